SELECT org, article, revenue_op AS own_price_revenue, revenue_spp AS net_revenue, sales_with_return AS net_units,
    revenue_spp::DOUBLE * CASE org
        WHEN 'Организация 3' THEN 0.09 WHEN 'Организация 4' THEN 0.12 WHEN 'Организация 5' THEN 0.16 ELSE 0.07
    END AS tax,
    commission + storage + other_services + log_to_seller + log_inbound + log_sales AS expenses,
    internal_ads + reviews + promotion AS ads
FROM {{oz_article_report past}}
