SELECT org, sku, article, subject, brand, title, manager, updated_at, fetch_id
FROM {{product_cards}}
WHERE sku IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY org, sku ORDER BY updated_at DESC NULLS LAST, fetch_id DESC, card_no DESC) = 1
