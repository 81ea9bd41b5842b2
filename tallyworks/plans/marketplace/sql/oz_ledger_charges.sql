SELECT article, sku, org,
    coalesce(sum(-amount) FILTER (is_commission), 0) AS commission,
    coalesce(sum(-amount) FILTER (is_log_inbound), 0) AS log_inbound,
    coalesce(sum(-amount) FILTER (is_log_to_seller), 0) AS log_to_seller,
    coalesce(sum(-amount) FILTER (is_log_sales), 0) AS log_sales,
    coalesce(sum(-amount) FILTER (is_other_services), 0) AS other_services,
    coalesce(sum(-amount) FILTER (is_storage), 0) AS storage,
    coalesce(sum(-amount) FILTER (is_reviews), 0) AS reviews,
    coalesce(sum(-amount) FILTER (is_promotion), 0) AS promotion
FROM {{classified_accruals}}
WHERE accrual_date BETWEEN $first_day AND $last_day
GROUP BY article, sku, org
