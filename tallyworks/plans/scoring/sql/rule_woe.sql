WITH counts AS (
    SELECT rule, category, count(dpd_20_75) AS labelled_count, count(*) FILTER (dpd_20_75 = 1) AS bad_count,
        count(*) FILTER (dpd_20_75 = 0) AS good_count
    FROM {{loan_book}} JOIN {{rule_results}} USING (application_id)
    GROUP BY rule, category
), sums AS (
    SELECT rule, sum(bad_count) AS all_bad, sum(good_count) AS all_good FROM counts GROUP BY rule
)
SELECT counts.*,
    CASE WHEN all_bad = 0 THEN NULL WHEN bad_count = 0 THEN 1e-6 ELSE bad_count / all_bad END AS bad_share,
    CASE WHEN all_good = 0 THEN NULL WHEN good_count = 0 THEN 1e-6 ELSE good_count / all_good END AS good_share,
    ln(good_share / bad_share) AS woe
FROM counts JOIN sums USING (rule)
