-- The rows of both marketplaces' reports; what one of them lacks is null.
SELECT * FROM {{wb_sku_report}} UNION ALL BY NAME SELECT * FROM {{oz_article_report}}
