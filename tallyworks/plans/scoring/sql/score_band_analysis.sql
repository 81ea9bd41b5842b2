SELECT segment, (floor(score / 50) * 50)::BIGINT AS band, count(*) AS application_count,
    count(loan_id) AS outcome_count, count(issued_at) AS issued_at_count, avg(main_debt) AS mean_debt,
    avg(vendor_score) AS mean_vendor_score, avg(is_issued) AS issue_rate, avg(fpd_30) AS fpd_rate,
    avg(surplus_60) AS mean_surplus, avg(ltv_60) AS mean_ltv, avg(dpd_20_75) AS default_rate
FROM {{segmented_loans}}
WHERE segment <> 'repeat' AND score IS NOT NULL
GROUP BY 1, 2
