WITH weighted AS (
    SELECT *,
        coalesce(revenue_op::DOUBLE / nullif(sum(revenue_op) OVER (), 0)::DOUBLE, 0) AS by_revenue,
        coalesce(avg_stock / nullif(sum(avg_stock) OVER (), 0), 0) AS by_stock,
        coalesce(avg_stock / nullif(sum(avg_stock) OVER (PARTITION BY org), 0), 0) AS by_stock_in_org
    FROM {{oz_article_facts}}
)
SELECT article, org,
    by_revenue * sum(reviews) OVER () AS reviews,
    by_stock_in_org * sum(storage) OVER (PARTITION BY org) AS storage,
    by_stock * sum(other_services) OVER () AS other_services,
    by_stock * sum(log_inbound) OVER () AS log_inbound,
    by_stock * sum(log_to_seller) OVER () AS log_to_seller
FROM weighted
