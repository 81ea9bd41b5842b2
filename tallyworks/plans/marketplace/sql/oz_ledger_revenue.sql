WITH parts AS (
    SELECT article, sku, org,
        coalesce(sum(quantity) FILTER (t IN ('Логистика', 'Обратная логистика')), 0)::BIGINT AS orders,
        coalesce(sum(quantity) FILTER (t = 'Выручка'), 0)::BIGINT AS sales_count,
        coalesce(sum(quantity) FILTER (t = 'Возврат выручки'), 0)::BIGINT AS return_count,
        coalesce(sum(amount) FILTER (t = 'Выручка' OR (t = 'Программы партнёров' AND g = 'Продажи')), 0) AS sales_spp,
        coalesce(sum(-amount) FILTER (t = 'Возврат выручки' OR (t = 'Программы партнёров' AND g = 'Возвраты')), 0)
            AS return_spp,
        coalesce(sum(amount) FILTER (t IN ('Выручка', 'Возврат выручки', 'Программы партнёров')), 0) AS revenue_spp,
        coalesce(sum(amount) FILTER (t = 'Баллы за скидки' AND g = 'Продажи'), 0) AS points_on_sales,
        coalesce(sum(amount) FILTER (t = 'Баллы за скидки' AND g = 'Возвраты'), 0) AS points_on_returns,
        coalesce(sum(amount) FILTER (t = 'Баллы за скидки'), 0) AS discount
    FROM {{classified_accruals}}
    WHERE accrual_date BETWEEN $first_day AND $last_day
    GROUP BY article, sku, org
)
SELECT article, sku, org, orders, sales_count, return_count, sales_count - return_count AS sales_with_return,
    sales_spp, return_spp, revenue_spp, sales_spp + points_on_sales AS sales_op,
    return_spp - points_on_returns AS return_op, revenue_spp + discount AS revenue_op, discount
FROM parts
