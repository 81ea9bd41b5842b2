WITH RECURSIVE moves AS (
    SELECT sku, sale_date, stock, row_number() OVER (PARTITION BY sku ORDER BY sale_date) AS place,
        coalesce(order_count, 0) - coalesce(sales_count, 0) + coalesce(return_count, 0) AS delta
    FROM daily_sales
), rolled AS (
    SELECT sku, sale_date, place, delta, coalesce(stock, 0) + delta AS balance FROM moves WHERE place = 1
    UNION ALL
    SELECT moves.sku, moves.sale_date, moves.place, moves.delta, greatest(balance + moves.delta, 0)
    FROM rolled JOIN moves ON moves.sku = rolled.sku AND moves.place = rolled.place + 1
)
SELECT sku, sale_date, delta, balance FROM rolled
