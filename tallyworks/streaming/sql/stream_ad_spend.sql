SELECT date_trunc('week', stat_date)::DATE AS week_start, org, sku, coalesce(sum(stat_sum), 0) AS spend,
    coalesce(sum(click_count), 0)::BIGINT AS click_count, coalesce(sum(view_count), 0)::BIGINT AS view_count
FROM {{owned_ad_stats}}
GROUP BY 1, 2, 3
