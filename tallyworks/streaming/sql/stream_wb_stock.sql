SELECT stock_date, sku, org, sum(coalesce(quantity, 0) + coalesce(in_way_from_client, 0))::BIGINT AS on_hand
FROM {{last_captures}}
WHERE org IS NOT NULL
GROUP BY stock_date, sku, org
