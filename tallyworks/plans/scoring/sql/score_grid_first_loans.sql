WITH first_loans AS (SELECT * FROM {{grid_loans}} WHERE loan_serial = 0)
SELECT vendor_band, flipped_band, count(dpd_20_75) AS labelled_count, avg(dpd_20_75) AS default_rate,
    avg(ltv_60) AS mean_ltv, (SELECT avg(dpd_20_75) FROM first_loans) AS overall_default_rate
FROM first_loans
WHERE score IS NOT NULL AND (dpd_20_75 IS NOT NULL OR ltv_60 IS NOT NULL)
GROUP BY vendor_band, flipped_band
