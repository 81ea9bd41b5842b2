SELECT sku, step, last_day + step AS ds, y[n] AS last_forecast, list_avg(y[greatest(n - 47, 1):]) AS mean_forecast,
    CASE WHEN n >= 24 THEN y[n - 23 + (step - 1) % 24] END AS seasonal_forecast
FROM (SELECT *, unnest(range(1, 49))::INT AS step FROM {{product_series}})
