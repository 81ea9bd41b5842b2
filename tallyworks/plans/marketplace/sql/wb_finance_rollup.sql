WITH lines AS (
    SELECT org, sku, sales_spp, return_spp, sales_op, return_op, logistics_full, log_to_wb, log_to_seller, penalty,
        wb_compensations, commission,
        sales_spp - return_spp AS revenue_spp,
        sales_op - return_op AS revenue_op,
        logistics_full - log_to_wb - log_to_seller AS log_sales,
        (sales_op - return_op) - (sales_spp - return_spp) AS discount,
        sales_count, return_count, log_to_wb_count, log_to_seller_count, log_to_client_sales, log_to_client_cancel,
        log_from_client_return, log_from_client_cancel,
        sales_count - return_count AS sales_with_return,
        log_to_client_sales + log_to_client_cancel AS orders
    FROM wb_finance
    WHERE date_sales BETWEEN $first_day AND $last_day
)
SELECT org, sku,
    coalesce(sum(COLUMNS(lambda name: NOT regexp_matches(name, 'org|sku|_count|_client_|_with_|orders'))), 0),
    coalesce(sum(COLUMNS('_count|_client_|_with_|orders')), 0)::BIGINT
FROM lines
GROUP BY org, sku
