-- Every application with its outcome, if it has one.
SELECT application_id, application_date, score, outcome.*
FROM applications LEFT JOIN {{clean_outcomes}} AS outcome ON loan_id = application_id
