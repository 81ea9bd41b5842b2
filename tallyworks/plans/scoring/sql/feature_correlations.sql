-- The correlation of every rule and label with default and with a missed first payment.
WITH book AS {{loan_book}}, long AS (
    SELECT application_id, rule AS feature, category::DOUBLE AS v FROM {{rule_results}}
    UNION ALL
    SELECT application_id, unnest(['fpd_30', 'surplus_60', 'ltv_60', 'dpd_20_75']),
        unnest([fpd_30, surplus_60, ltv_60, dpd_20_75])
    FROM book
), features AS (
    SELECT rule AS feature FROM {{rule_names}} UNION ALL SELECT unnest(['fpd_30', 'surplus_60', 'ltv_60', 'dpd_20_75'])
)
SELECT feature, nullif(corr(v, dpd_20_75), 'NaN') AS corr_dpd, nullif(corr(v, fpd_30), 'NaN') AS corr_fpd
FROM features LEFT JOIN (SELECT * FROM long JOIN book USING (application_id)) USING (feature)
GROUP BY feature
