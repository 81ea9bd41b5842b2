WITH shelves AS (SELECT sku, stock_date, sum(quantity) AS stock FROM {{wb_warehouse_stock}} GROUP BY sku, stock_date),
calendar AS (
    SELECT sku, day, arg_max(stock, stock_date) <= 0 AS is_out
    FROM shelves JOIN {{period_days}} ON stock_date <= day
    GROUP BY sku, day
), days AS (
    SELECT sku, day, is_out, coalesce(units, 0) AS units, coalesce(sales, 0) AS sales,
        day - row_number() OVER (PARTITION BY sku, is_out ORDER BY day)::INT AS run
    FROM calendar LEFT JOIN (
        SELECT sku, date_sales AS day, sum(sales_count) AS units, sum(sales_spp) AS sales FROM wb_finance GROUP BY ALL
    ) USING (sku, day)
), runs AS (
    SELECT sku, min(day) AS start_date, max(day) AS end_date, count(*)::INT AS out_days,
        sum(units)::BIGINT AS sold_units, sum(sales) AS sold
    FROM days WHERE is_out GROUP BY sku, run
), stocked AS (
    SELECT sku, count(*)::INT AS n, sum(units) AS units, sum(sales) AS sales FROM days WHERE NOT is_out GROUP BY sku
)
SELECT sku, start_date, end_date, out_days, end_date = $last_day AS ongoing, sold_units,
    units::DOUBLE / n AS daily_units,
    greatest(out_days * units - sold_units * n, 0)::DOUBLE / n AS lost_units,
    greatest(out_days * sales - sold * n, 0)::DOUBLE / n AS lost_sales
FROM runs LEFT JOIN stocked USING (sku)
