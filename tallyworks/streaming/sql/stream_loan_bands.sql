SELECT date_trunc('month', application_date)::DATE AS month_start, (floor(score / 50) * 50)::BIGINT AS band,
    count(*) AS matched_count, sum(is_issued)::BIGINT AS issued_count, count(dpd_20_75) AS labelled_count,
    avg(dpd_20_75) AS default_rate
FROM {{loan_book}}
WHERE loan_id IS NOT NULL AND score IS NOT NULL
GROUP BY 1, 2
