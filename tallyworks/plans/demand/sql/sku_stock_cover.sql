WITH recent AS (
    SELECT sku, least(DATE '2024-11-30' - min(sale_date) + 1, 48) AS days,
        coalesce(sum(sales_count - return_count) FILTER (sale_date > DATE '2024-11-30' - 48), 0) AS demand
    FROM daily_sales
    WHERE sale_date <= DATE '2024-11-30'
    GROUP BY sku
)
SELECT sku, stock AS closing_stock, demand / days AS daily_forecast,
    CASE WHEN demand > 0 THEN stock / daily_forecast END AS cover_days,
    greatest(ceil(48 * demand / days) - stock, 0)::BIGINT AS shortfall
FROM daily_sales JOIN recent USING (sku)
WHERE sale_date = DATE '2024-11-30' AND stock IS NOT NULL
