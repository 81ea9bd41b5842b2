WITH entries AS (
    SELECT org, unnest(json_extract(doc, '$.report[*]')) AS entry FROM {{parsed_pages}} WHERE kind = 'acceptance'
), fees AS (
    SELECT org, TRY_CAST(entry ->> 'nmID' AS BIGINT) AS sku, TRY_CAST(entry ->> 'total' AS DOUBLE) AS total FROM entries
)
SELECT org, sku, count(*) AS entry_count, coalesce(sum(total), 0) AS acceptance
FROM fees
WHERE sku IS NOT NULL
GROUP BY org, sku
