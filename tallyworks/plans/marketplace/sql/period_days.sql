-- Every day of the period.
SELECT CAST(unnest(generate_series($first_day, $last_day, INTERVAL 1 DAY)) AS DATE) AS day
