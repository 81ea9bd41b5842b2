SELECT subcategory, lag_days, r AS acf,
    1.96 * sqrt((1 + 2 * (sum(r * r) OVER (PARTITION BY subcategory ORDER BY lag_days) - r * r)) / m) AS band,
    abs(r) > band AS significant
FROM {{change_correlations}}
