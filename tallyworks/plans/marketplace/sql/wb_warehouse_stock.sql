WITH summed AS (
    SELECT stock_date, sku, subject, org, warehouse_name, coalesce(sum(COLUMNS('quantity|in_way')), 0)::BIGINT
    FROM {{last_captures}}
    WHERE stock_date BETWEEN $first_day AND $last_day
    GROUP BY stock_date, sku, subject, org, warehouse_name
)
SELECT *, quantity + in_way_from_client + 0.7::DOUBLE * in_way_to_client AS weighted_stock FROM summed
