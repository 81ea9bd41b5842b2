SELECT accrual_date, org, count(*) AS row_count,
    coalesce(sum(CASE t WHEN 'Выручка' THEN quantity WHEN 'Возврат выручки' THEN -quantity END), 0)::BIGINT
        AS net_units,
    coalesce(sum(amount), 0) AS net_amount,
    coalesce(sum(amount) FILTER (is_revenue_op AND t <> 'Баллы за скидки'), 0) AS revenue_spp,
    coalesce(sum(amount) FILTER (is_revenue_op), 0) AS revenue_op,
    coalesce(sum(-amount) FILTER (is_commission), 0) AS commission
FROM {{classified_accruals}}
WHERE accrual_date IS NOT NULL
GROUP BY accrual_date, org
