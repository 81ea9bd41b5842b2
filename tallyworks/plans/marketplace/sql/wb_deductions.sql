SELECT org, sku, sales_op - return_op AS revenue_op, sales_op - return_op - sales_spp + return_spp AS discount,
    commission, log_to_wb, log_to_seller, logistics_full - log_to_wb - log_to_seller AS log_sales, penalty,
    -wb_compensations AS compensation,
    sales_spp - return_spp - commission - logistics_full - penalty + wb_compensations AS payout,
    payout::DOUBLE / nullif(sales_op - return_op, 0)::DOUBLE AS payout_share
FROM {{wb_finance_rollup}}
