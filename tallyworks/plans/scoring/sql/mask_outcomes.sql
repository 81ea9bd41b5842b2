SELECT loan_id, loan_status, is_issued, CASE WHEN is_issued = 1 THEN COLUMNS('fpd_30|surplus_60|ltv_60|dpd_20_75') END
FROM {{clean_outcomes}}
