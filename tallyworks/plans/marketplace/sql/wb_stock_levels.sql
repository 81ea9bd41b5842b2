SELECT sku, count(*) FILTER (observed) AS observed_days,
    max(stock) FILTER (stock_date = $last_day) AS closing_stock, avg(coalesce(stock, 0)) AS avg_stock
FROM {{wb_stock_calendar}}
GROUP BY sku
