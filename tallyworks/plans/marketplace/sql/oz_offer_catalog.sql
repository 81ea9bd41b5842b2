WITH items AS (
    SELECT org, unnest(json_extract(doc, '$.result.items[*]')) AS item FROM {{parsed_pages}} WHERE kind = 'offers'
), offers AS (
    SELECT org, TRY_CAST(item ->> 'product_id' AS BIGINT) AS product_id, item ->> 'offer_id' AS article,
        count(*) AS listed_count
    FROM items
    GROUP BY ALL
), details AS (
    SELECT org, product_id, doc ->> '$.result.name' AS name, TRY_CAST(doc ->> '$.result.sku' AS BIGINT) AS sku
    FROM {{parsed_pages}}
    WHERE kind = 'offer_detail' AND json_type(doc, '$.result') = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY org, product_id ORDER BY fetch_id DESC) = 1
)
SELECT org, product_id, article, listed_count, name, sku FROM offers LEFT JOIN details USING (org, product_id)
