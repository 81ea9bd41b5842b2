WITH lists AS (
    SELECT fetch_id, org, json_extract(doc, '$.cards[*]') AS cards
    FROM {{parsed_pages}}
    WHERE kind = 'cards' AND json_type(doc, '$.cards') = 'ARRAY'
), cards AS (
    SELECT fetch_id, org, unnest(cards) AS card, generate_subscripts(cards, 1) AS card_no FROM lists
)
SELECT fetch_id, CAST(card_no AS INTEGER) AS card_no, org,
    TRY_CAST(card ->> 'nmID' AS BIGINT) AS sku,
    card ->> 'vendorCode' AS article,
    card ->> 'subjectName' AS subject,
    card ->> 'brand' AS brand,
    card ->> 'title' AS title,
    coalesce(card ->> '$.tags[0].name', 'нет менеджера') AS manager,
    TRY_CAST(card ->> 'createdAt' AS TIMESTAMP) AS created_at,
    TRY_CAST(card ->> 'updatedAt' AS TIMESTAMP) AS updated_at
FROM cards
