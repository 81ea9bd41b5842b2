WITH costs AS (
    SELECT article, avg(coalesce(amount, 0) + coalesce(labelling_fee, 0))::DOUBLE AS unit_cost
    FROM sheet_rows
    WHERE sheet = 'oz_costs'
    GROUP BY article
), goods AS (
    SELECT org, regexp_replace(article, '-[^-]*$', '') AS colour,
        coalesce(sum(sales_with_return * unit_cost), 0) AS goods_cost,
        coalesce(sum(sales_with_return) FILTER (unit_cost IS NULL), 0)::BIGINT AS uncosted_units
    FROM {{oz_article_facts past}} LEFT JOIN costs USING (article)
    GROUP BY 1, 2
)
SELECT pnl.org, article, own_price_revenue - tax - expenses - ads AS contribution, goods_cost, uncosted_units,
    contribution - goods_cost AS margin
FROM {{oz_period_pnl}} AS pnl
JOIN goods ON goods.org IS NOT DISTINCT FROM pnl.org AND colour IS NOT DISTINCT FROM article
