SELECT date_sales, org, sku, count(*) AS line_count,
    coalesce(sum(sales_spp), 0) AS sales_spp, coalesce(sum(return_spp), 0) AS return_spp,
    coalesce(sum(commission), 0) AS commission, coalesce(sum(penalty), 0) AS penalty,
    coalesce(sum(sales_count), 0)::BIGINT AS sales_count, coalesce(sum(return_count), 0)::BIGINT AS return_count
FROM wb_finance
GROUP BY date_sales, org, sku
