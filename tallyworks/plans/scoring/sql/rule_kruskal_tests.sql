-- The p-value integrates the tail of the chi-square density by the double-exponential rule.
WITH testable AS (
    SELECT segment, rule, category_count
    FROM {{rule_category_profile}}
    WHERE category_count >= 3
    GROUP BY ALL
    HAVING min(labelled_count) > 0
), ranked AS (
    SELECT segment, rule, category_count, category, count(*) OVER (PARTITION BY segment, rule, dpd_20_75) AS ties,
        rank() OVER (PARTITION BY segment, rule ORDER BY dpd_20_75) + (ties - 1) / 2 AS mean_rank
    FROM {{segmented_loans}} JOIN {{rule_results}} USING (application_id) JOIN testable USING (segment, rule)
    WHERE dpd_20_75 IS NOT NULL
), groups AS (
    SELECT segment, rule, category_count, category, count(*) AS m, sum(mean_rank) AS rank_sum,
        sum(ties ** 2 - 1) AS tied
    FROM ranked
    GROUP BY ALL
), tests AS (
    SELECT segment, rule, category_count, sum(m)::BIGINT AS n,
        abs(12 / (n * (n + 1)) * sum(rank_sum ** 2 / m) - 3 * (n + 1))
            / nullif(1 - sum(tied) / (n ** 3 - n), 0) AS statistic
    FROM groups
    GROUP BY segment, rule, category_count
), nodes AS (
    SELECT *, unnest(range(-256, 257)) / 64 AS s FROM tests
), tails AS (
    SELECT * EXCLUDE (s), sum(pi() / 2 * cosh(s) / 64 * exp(
        pi() / 2 * sinh(s) + (category_count - 3) / 2 * ln(statistic / 2 + exp(pi() / 2 * sinh(s)))
        - statistic / 2 - exp(pi() / 2 * sinh(s)) - lgamma((category_count - 1) / 2)
    )) AS p_value
    FROM nodes
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN p_value < 1e-300 THEN 0 ELSE p_value END AS p_value) FROM tails
