WITH sales AS (
    SELECT subcategory, sale_date AS ds, sku, sales_count - return_count AS net
    FROM daily_sales
    WHERE subcategory IS NOT NULL
), calendar AS (
    SELECT subcategory, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds
    FROM sales
    GROUP BY subcategory
)
SELECT subcategory, ds, coalesce(sum(net), 0)::BIGINT AS y, count(sku) AS product_count
FROM calendar LEFT JOIN sales USING (subcategory, ds)
GROUP BY subcategory, ds
