SELECT org, count(*) AS report_count, coalesce(sum(COLUMNS(* EXCLUDE (org, start_date, end_date))), 0)
FROM wb_weekly
WHERE start_date >= $first_day AND end_date <= $last_day
GROUP BY org
