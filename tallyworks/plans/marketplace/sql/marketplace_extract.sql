WITH sorted AS (
    SELECT 'wb_finance' AS source, date_sales IS NULL OR sku IS NULL AS rejected, date_sales AS day FROM wb_finance
    UNION ALL SELECT 'wb_stock', created_at IS NULL OR sku IS NULL, CAST(created_at AS DATE) FROM wb_stock
    UNION ALL SELECT 'wb_ad_stats', stat_date IS NULL OR sku IS NULL, stat_date FROM wb_ad_stats
    UNION ALL SELECT 'oz_ledger', accrual_date IS NULL, accrual_date FROM oz_ledger
    UNION ALL SELECT 'oz_stock', created_at IS NULL OR article IS NULL, CAST(created_at AS DATE) FROM oz_stock
    UNION ALL SELECT 'api_pages', CASE kind
        WHEN 'cards' THEN json_type(doc, '$.cards') = 'ARRAY'
        WHEN 'acceptance' THEN json_type(doc, '$.report') = 'ARRAY'
        WHEN 'offers' THEN json_type(doc, '$.result.items') = 'ARRAY'
        WHEN 'offer_detail' THEN json_type(doc, '$.result') = 'OBJECT'
    END IS NOT TRUE, $first_day FROM {{parsed_pages}}
)
SELECT source, count(rejected) AS read_rows,
    count(*) FILTER (rejected) AS rejected_rows,
    count(*) FILTER (NOT rejected AND day NOT BETWEEN $first_day AND $last_day) AS outside_rows,
    count(*) FILTER (NOT rejected AND day BETWEEN $first_day AND $last_day) AS landed_rows
FROM unnest(['wb_finance', 'wb_stock', 'wb_ad_stats', 'oz_ledger', 'oz_stock', 'api_pages']) AS sources(source)
LEFT JOIN sorted USING (source)
GROUP BY source
