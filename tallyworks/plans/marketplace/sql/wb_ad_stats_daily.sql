SELECT stat_date, external_id, sku, org, coalesce(sum(stat_sum), 0) AS spend,
    coalesce(sum(click_count), 0)::BIGINT AS click_count, coalesce(sum(view_count), 0)::BIGINT AS view_count
FROM {{owned_ad_stats}}
WHERE stat_date >= $first_day
GROUP BY stat_date, external_id, sku, org
