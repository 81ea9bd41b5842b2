SELECT fetch_id, card_no, sku, title, subject, CASE
    WHEN title IS NULL THEN 'нет категории'
    WHEN title ILIKE '%куртка%' AND title ILIKE '%кожан%' AND subject ILIKE '%куртк%' THEN 'Куртки кожаные'
    WHEN title ILIKE '%куртка%' AND title ILIKE '%зимн%' AND title NOT ILIKE '%стеган%' THEN 'Куртки зимние'
    WHEN title ILIKE '%куртка%' AND title ILIKE '%демисез%' THEN 'Куртки демисезон'
    WHEN title ILIKE '%куртка%' AND title ILIKE '%стеган%' THEN 'Куртки стеганные'
    WHEN title ILIKE '%пальто%' AND title ILIKE '%пиджак%' THEN 'Пальто-пиджак'
    WHEN title ILIKE '%дублен%' AND title ILIKE '%авиатор%' THEN 'Дубленки авиатор'
    WHEN title ILIKE '%дублен%' AND (title ILIKE '%двух%' OR title ILIKE '%двуст%') THEN 'Дубленки двухсторонние'
    ELSE coalesce(subject, 'нет категории')
END AS subcategory
FROM {{product_cards}}
