SELECT subcategory, ds, y - lag(y) OVER in_time AS difference, y - first(y) OVER in_time AS cumulative_change,
    y AS restored
FROM {{demand_series}}
WINDOW in_time AS (PARTITION BY subcategory ORDER BY ds)
QUALIFY difference IS NOT NULL
