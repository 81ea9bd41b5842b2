WITH finance AS {{wb_finance_rollup}}, levels AS {{wb_stock_levels}}, ads AS {{wb_ad_spend}}, active AS (
    SELECT sku FROM finance UNION SELECT sku FROM levels UNION SELECT sku FROM ads WHERE internal_ads IS NOT NULL
), joined AS (
    SELECT coalesce(finance.org, card.org) AS org, active.sku, article, subject, subcategory, manager,
        orders, sales_count, return_count, sales_with_return, sales_spp, return_spp, finance.revenue_spp, revenue_op,
        discount, commission, log_to_seller, log_sales, internal_ads, outside_ads,
        0.0000 AS purchase_price, 0.0000 AS package_full, 0.0000 AS cost, 0.0000 AS rrp, 0.0000 AS mrp,
        coalesce(log_to_wb, 0) + coalesce(costs.transit, 0) AS log_inbound, spread.penalty, costs.storage,
        CASE WHEN $last_day - $first_day < 31 THEN fees.acceptance ELSE costs.acceptance END AS acceptance,
        closing_stock, avg_stock
    FROM active
    LEFT JOIN finance ON finance.sku = active.sku
    LEFT JOIN levels ON levels.sku = active.sku
    LEFT JOIN ads ON ads.sku = active.sku
    LEFT JOIN {{wb_allocated_costs}} AS costs ON costs.sku = active.sku
    LEFT JOIN {{wb_catalog}} AS card ON card.sku = active.sku
    LEFT JOIN {{wb_penalty_spread}} AS spread ON spread.sku = finance.sku AND spread.org = finance.org
    LEFT JOIN {{wb_acceptance_fees}} AS fees ON fees.sku = finance.sku AND fees.org = finance.org
    WHERE active.sku <> 0
)
SELECT 'WB' AS mp, org, sku, article, subject, subcategory, coalesce(manager, 'нет менеджера') AS manager,
    coalesce(COLUMNS(* EXCLUDE (org, sku, article, subject, subcategory, manager)), 0)
FROM joined
