WITH clean AS (
    SELECT * REPLACE (if(isnan(price), NULL, price) AS price, if(isnan(spp), NULL, spp) AS spp) FROM daily_sales
)
SELECT sku, sale_date, sales_count - return_count AS net_units, price * spp AS price_spp,
    price * sales_count AS sales_amount, price * return_count AS return_amount, price * net_units AS revenue,
    price_spp * sales_count AS sales_spp, price_spp * return_count AS return_spp, price_spp * net_units AS revenue_spp,
    0.25 - spp AS real_commission, week(sale_date)::INT AS iso_week
FROM clean
