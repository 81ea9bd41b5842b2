WITH skus AS (SELECT sku, sum(revenue_spp) AS revenue_spp FROM {{wb_finance_rollup}} WHERE sku <> 0 GROUP BY sku)
SELECT sku, revenue_spp,
    row_number() OVER best_first AS revenue_rank,
    revenue_spp::DOUBLE / nullif(sum(revenue_spp) OVER (), 0)::DOUBLE AS revenue_share,
    (sum(revenue_spp) OVER best_first)::DOUBLE / nullif(sum(revenue_spp) OVER (), 0)::DOUBLE AS cumulative_share
FROM skus
WINDOW best_first AS (ORDER BY revenue_spp DESC, sku)
