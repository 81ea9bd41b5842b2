WITH scores AS (
    SELECT unnest(['score', 'vendor_score']) AS score_type,
        unnest([score::DOUBLE, CASE WHEN isfinite(vendor_score) THEN vendor_score END]) AS v
    FROM {{loan_book}}
), binned AS (
    SELECT score_type, min(v) OVER () AS low, max(v) OVER () AS high, CASE
        WHEN v IS NULL THEN NULL WHEN high = low THEN 0 WHEN v = high THEN 99 ELSE floor(100 * (v - low) / (high - low))
    END::INT AS bin_no
    FROM scores
)
SELECT score_type, bin_no, low + bin_no * (high - low) / 100 AS bin_low,
    low + (bin_no + 1) * (high - low) / 100 AS bin_high, count(*) AS value_count
FROM binned
GROUP BY ALL
