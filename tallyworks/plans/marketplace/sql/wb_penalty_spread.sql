WITH shared AS (
    SELECT org, sku, revenue_spp, penalty AS own_penalty,
        coalesce(revenue_spp::DOUBLE / nullif(sum(revenue_spp) OVER (), 0)::DOUBLE, 0) AS revenue_share,
        sum(CASE WHEN sku = 0 THEN penalty ELSE 0 END) OVER () AS pool
    FROM {{wb_finance_rollup}}
)
SELECT org, sku, revenue_spp, own_penalty, revenue_share, own_penalty + revenue_share * pool AS penalty
FROM shared
WHERE sku <> 0
