WITH tests AS (
    SELECT segment, rule, 't-test' AS test_name, statistic, p_value FROM {{rule_welch_tests}}
    UNION ALL SELECT segment, rule, 'Kruskal-Wallis', statistic, p_value FROM {{rule_kruskal_tests}}
), large AS (
    SELECT segment, rule, category_count
    FROM {{rule_category_profile}}
    GROUP BY ALL
    HAVING min(labelled_count) >= CASE segment WHEN 'all' THEN 100 ELSE 10 END
), placed AS (
    SELECT segment, rule, category_count, test_name, statistic, p_value, coalesce(p_value < 0.05, false) AS significant,
        row_number() OVER (PARTITION BY segment, significant ORDER BY printf('%.5e', p_value)::DOUBLE, number) AS place
    FROM tests JOIN large USING (segment, rule) JOIN {{rule_names}} USING (rule)
)
SELECT * EXCLUDE (place),
    CASE WHEN significant AND place <= CASE segment WHEN 'repeat' THEN 20 ELSE 10 END THEN place::INT END AS top_rank
FROM placed
