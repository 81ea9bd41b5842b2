SELECT subcategory, ds, y, CASE WHEN count(*) OVER recent = 12 THEN avg(y) OVER recent END AS rolling_mean
FROM {{demand_series}}
WINDOW recent AS (PARTITION BY subcategory ORDER BY ds ROWS 11 PRECEDING)
