WITH kinds AS (
    SELECT service_group, accrual_type, count(*) AS row_count, coalesce(sum(amount), 0) AS amount,
        max(is_revenue_op::INT + is_commission::INT + is_log_inbound::INT + is_log_to_seller::INT + is_log_sales::INT
            + is_other_services::INT + is_storage::INT + is_reviews::INT + is_promotion::INT) AS measure_count
    FROM {{classified_accruals}}
    WHERE accrual_date BETWEEN $first_day AND $last_day
    GROUP BY service_group, accrual_type
)
SELECT *, CASE measure_count WHEN 0 THEN 'none' WHEN 1 THEN 'once' ELSE 'several' END AS coverage FROM kinds
