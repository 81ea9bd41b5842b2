WITH lines AS (
    SELECT 'WB' AS mp, sku::VARCHAR AS product, date_sales AS day,
        sales_spp - return_spp AS revenue, sales_count - return_count AS units
    FROM wb_finance WHERE sku <> 0 AND day BETWEEN $first_day AND $last_day
    UNION ALL
    SELECT 'OZ', regexp_replace(article, '-[^-]*$', '') AS product, accrual_date AS day,
        if(accrual_type IN ('Выручка', 'Возврат выручки', 'Программы партнёров'), amount, 0),
        CASE accrual_type WHEN 'Выручка' THEN quantity WHEN 'Возврат выручки' THEN -quantity END
    FROM oz_ledger WHERE product <> 'нет' AND day BETWEEN $first_day AND $last_day
), products AS (
    SELECT mp, product, coalesce(sum(revenue), 0) AS revenue_spp FROM lines GROUP BY mp, product
), weeks AS (
    SELECT products.mp, products.product, coalesce(sum(units), 0) AS units
    FROM products
    CROSS JOIN (SELECT day AS monday FROM {{period_days}} WHERE isodow(day) = 1 AND day + 6 <= $last_day)
    LEFT JOIN lines ON lines.mp = products.mp AND lines.product = products.product AND date_trunc('week', day) = monday
    GROUP BY products.mp, products.product, monday
), measured AS (
    SELECT mp, product, revenue_spp,
        CASE WHEN revenue_spp > 0 THEN
            coalesce(sum(revenue_spp) OVER with_more, 0)::DOUBLE
            / (sum(greatest(revenue_spp, 0)) OVER (PARTITION BY mp))::DOUBLE
        END AS ahead_share,
        weekly_cv
    FROM products LEFT JOIN (
        SELECT mp, product, CASE WHEN sum(units) > 0 THEN stddev_pop(units) / avg(units) END AS weekly_cv
        FROM weeks GROUP BY mp, product
    ) USING (mp, product)
    WINDOW with_more AS (PARTITION BY mp ORDER BY revenue_spp DESC RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
)
SELECT mp, product, revenue_spp, ahead_share,
    CASE WHEN round(ahead_share, 9) < 0.8 THEN 'A' WHEN round(ahead_share, 9) < 0.95 THEN 'B' ELSE 'C' END AS abc_class,
    weekly_cv,
    CASE WHEN round(weekly_cv, 9) < 0.5 THEN 'X' WHEN round(weekly_cv, 9) < 1 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM measured
