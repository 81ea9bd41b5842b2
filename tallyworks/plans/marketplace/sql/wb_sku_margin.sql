WITH costs AS (
    SELECT sku, avg(coalesce(purchase_price, 0) + coalesce(package_full, 0))::DOUBLE AS unit_cost
    FROM wb_cost_sheet
    GROUP BY sku
)
SELECT org, sku, article, net_units, unit_cost, own_price_revenue - tax - expenses - ads AS contribution,
    coalesce(net_units * unit_cost, 0) AS goods_cost, if(unit_cost IS NULL, net_units, 0) AS uncosted_units,
    contribution - goods_cost AS margin
FROM {{wb_period_pnl}} LEFT JOIN costs USING (sku)
