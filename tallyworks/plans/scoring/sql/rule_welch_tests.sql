-- The p-value integrates the tail of Student's density by the double-exponential rule.
WITH groups AS (
    SELECT segment, rule, category, count(dpd_20_75) AS n, avg(dpd_20_75) AS mean, var_samp(dpd_20_75) / n AS u
    FROM {{segmented_loans}} JOIN {{rule_results}} USING (application_id)
    GROUP BY segment, rule, category
    QUALIFY count(*) OVER (PARTITION BY segment, rule) = 2
), tests AS (
    SELECT segment, rule, a.n AS n0, b.n AS n1, a.mean AS mean0, b.mean AS mean1,
        (a.mean - b.mean) / sqrt(nullif(a.u + b.u, 0)) AS statistic,
        nullif(a.u + b.u, 0) ** 2 / (a.u ** 2 / (a.n - 1) + b.u ** 2 / (b.n - 1)) AS dof
    FROM groups AS a JOIN groups AS b USING (segment, rule)
    WHERE a.category < b.category AND a.n >= 2 AND b.n >= 2
), nodes AS (
    SELECT *, unnest(range(-256, 257)) / 64 AS s FROM tests
), tails AS (
    SELECT * EXCLUDE (s), sum(pi() * cosh(s) / 64 * exp(
        pi() / 2 * sinh(s) + lgamma((dof + 1) / 2) - lgamma(dof / 2) - ln(dof * pi()) / 2
        - (dof + 1) / 2 * ln(1 + (abs(statistic) + exp(pi() / 2 * sinh(s))) ** 2 / dof)
    )) AS p_value
    FROM nodes
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN p_value < 1e-300 THEN 0 ELSE p_value END AS p_value) FROM tails
