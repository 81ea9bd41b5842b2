SELECT coalesce(card.manager, 'нет менеджера') AS manager, subcategory, count(DISTINCT sku) AS sku_count,
    sum(own_price_revenue) AS own_price_revenue, sum(net_revenue) AS net_revenue, sum(net_units)::BIGINT AS net_units,
    sum(tax) AS tax, sum(expenses) AS expenses, sum(ads) AS ads,
    sum(own_price_revenue - tax - expenses - ads) AS contribution
FROM {{wb_period_pnl}} LEFT JOIN {{wb_catalog}} AS card USING (sku)
GROUP BY 1, 2
