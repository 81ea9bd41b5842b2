SELECT oz_sku AS sku, count(*) AS entry_count, coalesce(sum(amount), 0) AS internal_ads
FROM {{dated_sheet_rows}}
WHERE sheet = 'oz_ads' AND oz_sku IS NOT NULL AND contains(date_text, '.')
    AND entry_date BETWEEN $first_day AND $last_day
GROUP BY oz_sku
