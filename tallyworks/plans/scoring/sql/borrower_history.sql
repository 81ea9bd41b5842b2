WITH history AS (
    SELECT application_id, own.user_id, other.loan_id, other.main_debt, other.dpd_20_75,
        application_date - other.decided_at::DATE AS age,
        other.is_issued = 1 AS is_loan,
        is_loan AND other.dpd_20_75 IN (0, 1) AND application_date - other.issued_at::DATE > 75 AS matured
    FROM applications
    LEFT JOIN outcomes AS own ON own.loan_id = application_id
    LEFT JOIN {{clean_outcomes}} AS other
        ON other.user_id = own.user_id AND other.loan_id <> application_id AND other.decided_at::DATE < application_date
)
SELECT application_id, user_id, count(loan_id) AS prior_decisions, count(*) FILTER (age <= 90) AS recent_decisions,
    count(*) FILTER (is_loan) AS prior_loans,
    coalesce(sum(main_debt) FILTER (is_loan AND isfinite(main_debt)), 0) AS prior_borrowed,
    (min(age) FILTER (is_loan))::INT AS days_since_loan,
    count(*) FILTER (matured) AS matured_loans, count(*) FILTER (matured AND dpd_20_75 = 1) AS known_defaults
FROM history
GROUP BY application_id, user_id
