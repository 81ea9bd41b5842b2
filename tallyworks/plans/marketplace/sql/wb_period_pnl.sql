SELECT org, sku, article, sales_spp - return_spp + discount AS own_price_revenue,
    sales_spp - return_spp AS net_revenue, sales_with_return AS net_units,
    (sales_spp - return_spp)::DOUBLE * CASE org
        WHEN 'Организация 1' THEN 0.12 WHEN 'Организация 3' THEN 0.09 WHEN 'Организация 5' THEN 0.16 ELSE 0.07
    END AS tax,
    discount + commission + log_to_seller + log_inbound + log_sales + storage + acceptance + penalty AS expenses,
    internal_ads::DOUBLE AS ads
FROM {{wb_sku_report past}}
