WITH texts AS (
    SELECT doc_id, NULL AS item_id, false AS is_item, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, true, text FROM benchmark
), worded AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), item_windows AS (
    SELECT item_id, least(len(words), 13) AS size,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded
    WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place,
        unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM item_windows)
    WHERE NOT is_item
), hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM document_windows JOIN item_windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
