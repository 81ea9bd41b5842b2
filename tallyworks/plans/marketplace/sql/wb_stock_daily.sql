WITH days AS (
    SELECT stock_date, sku, org, sum(coalesce(quantity, 0) + coalesce(in_way_from_client, 0))::BIGINT AS on_hand
    FROM {{last_captures}}
    WHERE org IS NOT NULL AND stock_date BETWEEN $first_day AND $last_day
    GROUP BY ALL
)
SELECT *,
    on_hand / nullif(sum(on_hand) OVER (PARTITION BY stock_date, org), 0) AS org_share,
    on_hand / nullif(sum(on_hand) OVER (PARTITION BY stock_date), 0) AS day_share
FROM days
