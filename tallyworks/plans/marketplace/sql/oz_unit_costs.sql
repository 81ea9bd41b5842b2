SELECT manager, article, count(*) AS entry_count, avg(coalesce(amount, 0) - 150)::DOUBLE AS purchase_price,
    avg(150 + coalesce(labelling_fee, 0))::DOUBLE AS package_full
FROM sheet_rows
WHERE sheet = 'oz_costs'
GROUP BY manager, article
