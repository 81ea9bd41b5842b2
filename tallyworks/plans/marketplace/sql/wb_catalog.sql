SELECT card.sku, org, article, card.title, card.subject, subcategory, manager, updated_at,
    count(DISTINCT (org, article, card.title, card.subject, manager)) OVER (PARTITION BY card.sku) AS variant_count
FROM {{product_cards}} AS card
JOIN {{card_subcategories}} USING (fetch_id, card_no)
WHERE card.sku IS NOT NULL AND article IS NOT NULL AND card.title IS NOT NULL AND card.subject IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY card.sku ORDER BY updated_at DESC NULLS LAST, fetch_id DESC, card_no DESC) = 1
