SELECT sheet,
    CASE
        WHEN entry_date IS NULL THEN 'bad_date'
        WHEN entry_date + 7 NOT BETWEEN $first_day AND $last_day THEN 'outside_period'
        WHEN coalesce(wb_sku, 0) = 0 THEN 'no_sku'
        WHEN reported.sku IS NULL THEN 'unknown_sku'
        ELSE 'reported'
    END AS fate,
    count(*) AS row_count, count(DISTINCT wb_sku) AS sku_count, coalesce(sum(amount), 0) AS amount
FROM {{dated_sheet_rows}}
LEFT JOIN (SELECT DISTINCT sku FROM {{wb_sku_report}}) AS reported ON reported.sku = wb_sku
WHERE sheet IN ('external_ads', 'blogger_ads', 'giveaways')
GROUP BY 1, 2
