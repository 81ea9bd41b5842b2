SELECT mp, article, row_number() OVER (PARTITION BY mp, article ORDER BY org NULLS LAST, sku) AS occurrence,
    org, sku, revenue_spp
FROM {{both_reports}}
QUALIFY occurrence > 1
