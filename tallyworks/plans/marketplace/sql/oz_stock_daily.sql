SELECT created_at::DATE AS stock_date, organization_id, article, count(*) AS capture_count,
    coalesce(sum(promised_amount + free_to_sell_amount + reserved_amount), 0)::BIGINT AS stock
FROM oz_stock
WHERE created_at::DATE >= $first_day
GROUP BY 1, 2, 3
