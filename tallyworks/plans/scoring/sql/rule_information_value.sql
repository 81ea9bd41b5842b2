WITH rules AS (
    SELECT rule, number, coalesce(sum((good_share - bad_share) * woe), 0) AS iv
    FROM {{rule_names}} LEFT JOIN {{rule_woe}} USING (rule)
    GROUP BY rule, number
)
SELECT rule, iv, iv > 0.2 AS strong, (row_number() OVER (ORDER BY round(iv, 9) DESC, number))::INT AS iv_rank FROM rules
