WITH articles AS (
    SELECT article, coalesce(lines.org, owner) AS org, sum(orders)::BIGINT AS orders,
        sum(sales_with_return)::BIGINT AS sales_with_return, sum(revenue_op) AS revenue_op
    FROM {{oz_ledger_revenue}} AS lines LEFT JOIN {{article_owners}} USING (article)
    GROUP BY 1, 2
)
SELECT *, CASE WHEN sales_with_return > 0 THEN revenue_op::DOUBLE / sales_with_return ELSE 0 END AS price,
    orders * price AS order_value
FROM articles
