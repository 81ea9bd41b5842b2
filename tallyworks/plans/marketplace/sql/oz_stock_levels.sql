WITH days AS (
    SELECT article, stock_date, sum(stock)::BIGINT AS stock
    FROM {{oz_stock_daily}}
    WHERE article IS NOT NULL AND stock_date <= $last_day
    GROUP BY article, stock_date
)
SELECT article, count(*) AS observed_days, max(stock) FILTER (stock_date = $last_day) AS closing_stock,
    avg(stock) AS avg_stock
FROM days
GROUP BY article
