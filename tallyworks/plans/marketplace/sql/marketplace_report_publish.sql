SELECT mp, org, article, sku, subject, orders, sales_count, sales_with_return, return_count, sales_spp, return_spp,
    discount, commission, log_sales, internal_ads, outside_ads, promotion, log_to_seller, log_inbound, storage,
    acceptance, penalty, other_services, reviews, closing_stock, avg_stock,
    $first_day AS period_start, $last_day AS period_end, DATE '2025-05-26' AS refreshed_on
FROM {{both_reports}}
