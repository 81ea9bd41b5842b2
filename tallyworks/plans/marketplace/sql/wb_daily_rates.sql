WITH days AS (
    SELECT day AS rate_date, (SELECT max(start_date) FROM wb_weekly WHERE start_date <= day) AS report_start
    FROM {{period_days}}
)
SELECT rate_date, org, report_start,
    coalesce(sum(transit), 0)::DOUBLE / 7 AS transit,
    coalesce(sum(acceptance), 0)::DOUBLE / 7 AS acceptance,
    coalesce(sum(storage), 0)::DOUBLE / 7 AS storage
FROM days JOIN wb_weekly ON start_date = report_start
WHERE org IS NOT NULL
GROUP BY rate_date, org, report_start
