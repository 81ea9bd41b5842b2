SELECT segment, rule, category, count(*) AS application_count, count(dpd_20_75) AS labelled_count,
    count(*) OVER (PARTITION BY segment, rule) AS category_count
FROM {{segmented_loans}} JOIN {{rule_results}} USING (application_id)
GROUP BY segment, rule, category
