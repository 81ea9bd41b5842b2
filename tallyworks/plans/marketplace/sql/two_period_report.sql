WITH past AS (
    SELECT 'WB' AS mp, * FROM {{wb_period_pnl}} UNION ALL BY NAME SELECT 'OZ' AS mp, * FROM {{oz_period_pnl}}
)
SELECT coalesce(present.mp, past.mp) AS mp, coalesce(present.org, past.org) AS org,
    coalesce(present.article, past.article) AS article, coalesce(present.sku, past.sku) AS sku,
    present.* EXCLUDE (mp, org, article, sku, period_start, period_end, refreshed_on),
    own_price_revenue AS past_own_price_revenue, net_revenue AS past_net_revenue, net_units AS past_net_units,
    tax AS past_tax, expenses AS past_expenses, ads AS past_ads,
    $first_day AS period_start, $last_day AS period_end,
    (SELECT min(day) FROM {{period_days past}}) AS past_start, (SELECT max(day) FROM {{period_days past}}) AS past_end
FROM {{marketplace_report_publish}} AS present
FULL JOIN past ON past.mp = present.mp AND past.org IS NOT DISTINCT FROM present.org
    AND past.article IS NOT DISTINCT FROM present.article AND past.sku IS NOT DISTINCT FROM present.sku
