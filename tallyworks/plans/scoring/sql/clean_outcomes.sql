-- Outcomes with NaN as null and issued loans flagged.
SELECT * REPLACE (
        if(isnan(main_debt), NULL, main_debt) AS main_debt,
        if(isnan(vendor_score), NULL, vendor_score) AS vendor_score,
        if(isnan(vendor_score_issued), NULL, vendor_score_issued) AS vendor_score_issued,
        if(isnan(surplus_60), NULL, surplus_60) AS surplus_60,
        if(isnan(ltv_60), NULL, ltv_60) AS ltv_60
    ),
    CASE WHEN loan_status IN ('LoanIssued', 'LoanReturned') THEN 1 ELSE 0 END AS is_issued
FROM outcomes
