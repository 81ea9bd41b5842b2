-- The autocorrelation r of each series' m daily changes, at lags 1 to 10.
WITH centred AS (
    SELECT subcategory, ds, difference - avg(difference) OVER series AS x, count(*) OVER series AS m
    FROM {{series_differences}}
    WINDOW series AS (PARTITION BY subcategory)
    QUALIFY m >= 22 AND min(difference) OVER series < max(difference) OVER series
), products AS (
    SELECT later.subcategory, later.m, lag_days, sum(later.x * earlier.x) AS total
    FROM (SELECT *, unnest(range(11))::INT AS lag_days FROM centred) AS later
    JOIN centred AS earlier ON earlier.subcategory = later.subcategory AND earlier.ds = later.ds - lag_days
    GROUP BY ALL
)
SELECT subcategory, m, lag_days, total / first(total) OVER (PARTITION BY subcategory ORDER BY lag_days) AS r
FROM products
QUALIFY lag_days > 0
