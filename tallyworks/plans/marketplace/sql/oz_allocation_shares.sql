SELECT article, org, revenue_op, avg_stock,
    revenue_op::DOUBLE / nullif(sum(revenue_op) OVER (), 0)::DOUBLE AS revenue_share,
    avg_stock / nullif(sum(avg_stock) OVER (), 0) AS stock_share,
    avg_stock / nullif(sum(avg_stock) OVER (PARTITION BY org), 0) AS org_stock_share
FROM {{oz_article_facts}}
