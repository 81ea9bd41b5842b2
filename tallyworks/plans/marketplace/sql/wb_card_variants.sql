SELECT card.sku, org, article, card.title, card.subject, manager, count(*) AS card_count,
    max(updated_at) AS updated_at, subcategory
FROM {{product_cards}} AS card
JOIN {{card_subcategories}} USING (fetch_id, card_no)
WHERE card.sku IS NOT NULL AND article IS NOT NULL AND card.title IS NOT NULL AND card.subject IS NOT NULL
GROUP BY ALL
