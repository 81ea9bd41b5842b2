WITH seen AS (
    SELECT sku, stock_date, sum(on_hand)::DOUBLE AS stock FROM {{wb_stock_daily}} GROUP BY ALL
), grid AS (
    SELECT sku, unnest(generate_series($first_day, $last_day, INTERVAL 1 DAY))::DATE AS stock_date
    FROM (SELECT DISTINCT sku FROM seen)
)
SELECT grid.sku, grid.stock_date, coalesce(behind.stock_date = grid.stock_date, false) AS observed,
    behind.stock + coalesce(
        (ahead.stock - behind.stock) * (grid.stock_date - behind.stock_date) / (ahead.stock_date - behind.stock_date), 0
    ) AS stock
FROM grid
ASOF LEFT JOIN seen AS behind ON behind.sku = grid.sku AND behind.stock_date <= grid.stock_date
ASOF LEFT JOIN seen AS ahead ON ahead.sku = grid.sku AND ahead.stock_date > grid.stock_date
