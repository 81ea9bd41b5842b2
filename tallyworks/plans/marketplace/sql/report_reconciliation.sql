WITH wb AS {{wb_sku_report}}, oz AS {{oz_article_report}}, sums(mp, measure, taken, shown) AS (
    SELECT 'WB', 'revenue_spp', (SELECT sum(revenue_spp) FROM {{wb_finance_rollup}}), sum(revenue_spp) FROM wb
    UNION ALL SELECT 'WB', 'internal_ads', (SELECT sum(internal_ads) FROM {{wb_ad_spend}}), sum(internal_ads) FROM wb
    UNION ALL SELECT 'OZ', 'revenue_op', (SELECT sum(revenue_op) FROM {{oz_ledger_revenue}}), sum(revenue_op) FROM oz
    UNION ALL SELECT 'OZ', 'internal_ads', (SELECT sum(internal_ads) FROM {{oz_ad_spend}}), sum(internal_ads) FROM oz
), totals AS (
    SELECT mp, measure, coalesce(taken, 0) AS source_total, coalesce(shown, 0) AS report_total FROM sums
)
SELECT *, report_total - source_total AS gap,
    CASE mp
        WHEN 'WB' THEN round_even(source_total, 0) = round_even(report_total, 0)
        ELSE source_total = report_total
    END AS balanced
FROM totals
