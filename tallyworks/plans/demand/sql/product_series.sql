-- Every product's gap-free net units as a list, with its last day.
WITH calendar AS (
    SELECT sku, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM daily_sales
    GROUP BY sku
)
SELECT sku, max(sale_date) AS last_day, count(*) AS n,
    list(coalesce(sales_count - return_count, 0)::DOUBLE ORDER BY sale_date) AS y
FROM calendar LEFT JOIN daily_sales USING (sku, sale_date)
GROUP BY sku
