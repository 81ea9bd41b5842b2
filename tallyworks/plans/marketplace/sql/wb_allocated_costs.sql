SELECT sku, coalesce(sum(org_share * transit), 0) AS transit, coalesce(sum(org_share * acceptance), 0) AS acceptance,
    coalesce(sum(org_share * storage), 0) AS storage
FROM {{wb_stock_daily}} AS stock
LEFT JOIN {{wb_daily_rates}} AS rates ON rates.rate_date = stock.stock_date AND rates.org = stock.org
GROUP BY sku
