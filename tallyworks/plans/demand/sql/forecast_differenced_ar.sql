WITH fits AS (
    SELECT sku, last_day, y[n] AS level, y[n] - y[n - 1] AS change, greatest(-1, least(1, coalesce(
        list_sum([(y[t] - y[t - 1]) * (y[t - 1] - y[t - 2]) FOR t IN range(3, n + 1)])
        / nullif(list_sum([(y[t - 1] - y[t - 2]) ** 2 FOR t IN range(3, n + 1)]), 0), 0
    ))) AS phi
    FROM {{product_series}}
    WHERE n >= 30
)
SELECT sku, step, last_day + step AS ds, phi,
    level + change * sum(phi ** step) OVER (PARTITION BY sku ORDER BY step) AS forecast
FROM (SELECT *, unnest(range(1, 49))::INT AS step FROM fits)
