WITH raw AS (
    SELECT application_id, coalesce(sum(category * (0.5 + number % 7 / 4)), 0) AS raw_score
    FROM applications LEFT JOIN {{rule_results}} USING (application_id) LEFT JOIN {{rule_names}} USING (rule)
    GROUP BY application_id
), bounded AS (
    SELECT *, min(raw_score) OVER () AS low, max(raw_score) OVER () AS high FROM raw
)
SELECT application_id, raw_score,
    round_even(999 - 899 * (raw_score - low) / nullif(high - low, 0), 0)::INT AS scaled_score
FROM bounded
