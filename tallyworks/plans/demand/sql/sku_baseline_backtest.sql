WITH days AS (
    SELECT sku, y[n - 48 + step] AS actual, unnest(['last', 'mean', 'seasonal']) AS model,
        unnest([y[n - 48], list_avg(y[n - 95:n - 48]), y[n - 71 + (step - 1) % 24]]) AS forecast
    FROM (SELECT *, unnest(range(1, 49)) AS step FROM {{product_series}} WHERE n >= 96)
)
SELECT sku, model, avg(abs(actual - forecast)) AS mae, sqrt(mae) AS rmae,
    100 * avg(abs((actual - forecast) / nullif(actual, 0))) AS mape,
    100 * avg(abs((actual - forecast) / nullif(forecast, 0))) AS mape_f,
    row_number() OVER (PARTITION BY sku ORDER BY round(mae, 9), model) = 1 AS best
FROM days
GROUP BY sku, model
