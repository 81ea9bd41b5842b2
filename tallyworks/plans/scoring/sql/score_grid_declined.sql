SELECT vendor_band, flipped_band, count(*) AS application_count
FROM {{grid_loans}}
WHERE score IS NOT NULL AND loan_serial >= 0 AND is_issued = 0
GROUP BY vendor_band, flipped_band
