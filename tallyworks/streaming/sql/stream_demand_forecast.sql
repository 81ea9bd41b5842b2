SELECT sku, last_day, n AS series_days, y[n] AS last_forecast, list_avg(y[greatest(n - 47, 1):]) AS mean_forecast
FROM {{product_series}}
