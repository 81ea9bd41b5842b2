-- The applications that have a vendor score, with their cell in the grid of both scores.
SELECT *, (floor(vendor_score / 100) * 100)::BIGINT AS vendor_band,
    (floor((max(score) OVER () + min(score) OVER () - score) / 100) * 100)::BIGINT AS flipped_band
FROM {{loan_book}}
WHERE isfinite(vendor_score)
