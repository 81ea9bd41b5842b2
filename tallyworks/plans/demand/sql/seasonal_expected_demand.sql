SELECT sku, sale_date, subcategory,
    CASE WHEN subcategory IS NOT NULL THEN
        avg(order_count) OVER (PARTITION BY subcategory, month(sale_date))
        / nullif(avg(order_count) OVER (PARTITION BY subcategory), 0)
    END AS factor,
    2 * factor AS expected_orders
FROM daily_sales
