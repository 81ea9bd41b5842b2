WITH book AS {{loan_book}}, binned AS (
    SELECT application_id, rule AS feature, category::DOUBLE AS bin
    FROM (SELECT application_id, rule FROM applications, {{rule_names}})
    LEFT JOIN {{rule_results}} USING (application_id, rule)
    UNION ALL
    SELECT application_id, unnest(['score', 'vendor_score']),
        unnest([floor(score / 50), if(isfinite(vendor_score), floor(vendor_score / 50), NULL)])
    FROM book
), counts AS (
    SELECT feature, bin, count(*) AS n,
        if(application_date >= DATE '2024-07-01', date_trunc('month', application_date)::DATE, NULL) AS own_month
    FROM binned JOIN book USING (application_id)
    GROUP BY ALL
), sides AS (
    SELECT feature, month_start, sum(n) FILTER (own_month IS NULL) AS b, sum(n) FILTER (own_month = month_start) AS m
    FROM counts, (SELECT DISTINCT own_month AS month_start FROM counts WHERE own_month IS NOT NULL)
    GROUP BY feature, month_start, bin
), shares AS (
    SELECT *, coalesce(b / sum(b) OVER pair, 1e-6) AS b_share, coalesce(m / sum(m) OVER pair, 1e-6) AS m_share
    FROM sides
    WINDOW pair AS (PARTITION BY feature, month_start)
)
SELECT feature, month_start, coalesce(sum(b), 0)::BIGINT AS baseline_count, sum(m)::BIGINT AS month_count,
    if(baseline_count > 0, sum((m_share - b_share) * ln(m_share / b_share)), NULL) AS psi
FROM shares
GROUP BY feature, month_start
