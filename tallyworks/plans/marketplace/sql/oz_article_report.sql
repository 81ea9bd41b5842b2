WITH sizes AS (
    SELECT facts.org, regexp_replace(facts.article, '-[^-]*$', '') AS article,
        orders, sales_count, return_count, sales_with_return, sales_spp, return_spp, revenue_spp, sales_op, return_op,
        revenue_op, discount, commission, log_sales, promotion, internal_ads, pooled.* EXCLUDE (article, org),
        closing_stock, avg_stock
    FROM {{oz_article_facts}} AS facts
    JOIN {{oz_reallocated_costs}} AS pooled
        ON pooled.article IS NOT DISTINCT FROM facts.article AND pooled.org IS NOT DISTINCT FROM facts.org
), colours AS (
    SELECT org, article, sum(COLUMNS(* EXCLUDE (org, article))) FROM sizes GROUP BY org, article
)
SELECT 'OZ' AS mp, * REPLACE (
    orders::BIGINT AS orders, sales_count::BIGINT AS sales_count, return_count::BIGINT AS return_count,
    sales_with_return::BIGINT AS sales_with_return, closing_stock::BIGINT AS closing_stock
)
FROM colours
WHERE article IS DISTINCT FROM 'нет'
