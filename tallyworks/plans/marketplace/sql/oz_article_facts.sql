WITH levels AS {{oz_stock_levels}}, ads AS {{oz_ad_spend}}, booked AS (
    SELECT revenue.*, charges.* EXCLUDE (article, sku, org)
    FROM {{oz_ledger_revenue}} AS revenue
    JOIN {{oz_ledger_charges}} AS charges ON revenue.article IS NOT DISTINCT FROM charges.article
        AND revenue.sku IS NOT DISTINCT FROM charges.sku AND revenue.org IS NOT DISTINCT FROM charges.org
), lines AS (
    SELECT * FROM booked
    UNION ALL BY NAME SELECT article FROM levels ANTI JOIN booked USING (article) WHERE closing_stock IS NOT NULL
    UNION ALL BY NAME SELECT sku FROM ads ANTI JOIN booked USING (sku)
), joined AS (
    SELECT article, coalesce(org, owner) AS org, orders, sales_count, return_count, sales_with_return,
        sales_spp, return_spp, revenue_spp, sales_op, return_op, revenue_op, discount, commission, log_sales, promotion,
        internal_ads, reviews, storage, other_services, log_inbound, log_to_seller, closing_stock, avg_stock
    FROM lines LEFT JOIN levels USING (article) LEFT JOIN ads USING (sku) LEFT JOIN {{article_owners}} USING (article)
), summed AS (
    SELECT article, org, coalesce(sum(COLUMNS(* EXCLUDE (article, org))), 0) FROM joined GROUP BY article, org
)
SELECT * REPLACE (
    orders::BIGINT AS orders, sales_count::BIGINT AS sales_count, return_count::BIGINT AS return_count,
    sales_with_return::BIGINT AS sales_with_return, closing_stock::BIGINT AS closing_stock
)
FROM summed
