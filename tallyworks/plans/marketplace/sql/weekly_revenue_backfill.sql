WITH weeks AS (
    SELECT date_trunc('week', date_sales)::DATE AS week_start, org, sku,
        coalesce(sum(sales_spp), 0) - coalesce(sum(return_spp), 0) AS net_revenue,
        coalesce(sum((sales_op - return_op) - (sales_spp - return_spp)), 0) AS discount,
        coalesce(sum(sales_count - return_count), 0)::BIGINT AS net_units
    FROM wb_finance
    WHERE sku <> 0
    GROUP BY ALL
)
SELECT this.week_start, this.org, this.sku, this.net_revenue,
    this.net_revenue + this.discount AS own_price_revenue, this.net_units,
    this.net_revenue::DOUBLE * CASE this.org
        WHEN 'Организация 1' THEN 0.12 WHEN 'Организация 3' THEN 0.09 WHEN 'Организация 5' THEN 0.16 ELSE 0.07
    END AS tax,
    earlier.net_revenue AS previous_net_revenue
FROM weeks AS this
LEFT JOIN weeks AS earlier
    ON earlier.org = this.org AND earlier.sku = this.sku AND earlier.week_start = this.week_start - 7
