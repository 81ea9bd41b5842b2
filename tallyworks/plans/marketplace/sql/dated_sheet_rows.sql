-- Worksheet rows with their hand-written date read.
SELECT *, TRY_CAST(CASE
    WHEN regexp_full_match(trim(date_text, ' '), '\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        THEN left(trim(date_text, ' '), 10)
    WHEN regexp_full_match(trim(date_text, ' '), '\d{2}\.\d{2}\.\d{4}')
        THEN regexp_replace(trim(date_text, ' '), '(..).(..).(....)', '\3-\2-\1')
    WHEN regexp_full_match(trim(date_text, ' '), '\d{2}/\d{2}/\d{2}')
        THEN regexp_replace(trim(date_text, ' '), '(..).(..).(..)', '20\3-\2-\1')
END AS DATE) AS entry_date
FROM sheet_rows
