WITH tests AS (
    SELECT rule, max(p_value) FILTER (segment = 'all') AS p_all, max(p_value) FILTER (segment = 'first') AS p_first,
        max(p_value) FILTER (segment = 'repeat') AS p_repeat, count(*) FILTER (significant) AS passed
    FROM {{rule_screening}}
    GROUP BY rule
)
SELECT rule, p_all, p_first, p_repeat, coalesce(passed, 0)::INT AS significant_segments, iv, strong, iv_rank,
    corr_dpd, corr_fpd
FROM {{rule_information_value}} LEFT JOIN tests USING (rule) JOIN {{feature_correlations}} ON feature = rule
