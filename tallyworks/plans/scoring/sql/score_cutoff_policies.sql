WITH scored AS (
    SELECT score, vendor_score, is_issued = 1 AS issued, dpd_20_75, ltv_60
    FROM applications JOIN {{clean_outcomes}} ON loan_id = application_id
    WHERE score IS NOT NULL AND isfinite(vendor_score)
), replayed AS (
    SELECT *, score < score_limit AND vendor_score >= vendor_floor AS accepted
    FROM generate_series(150, 1000, 50) AS limits(score_limit)
    CROSS JOIN generate_series(300, 850, 50) AS floors(vendor_floor)
    LEFT JOIN scored ON true
), policies AS (
    SELECT score_limit::INT AS score_limit, vendor_floor::INT AS vendor_floor,
        count(*) FILTER (accepted) AS accepted_count,
        count(*) FILTER (accepted AND NOT issued) AS swap_in,
        count(*) FILTER (issued AND NOT accepted) AS swap_out,
        count(*) FILTER (accepted AND issued AND dpd_20_75 IN (0, 1)) AS labelled_count,
        count(*) FILTER (accepted AND issued AND dpd_20_75 = 1) AS defaults,
        defaults / nullif(labelled_count, 0) AS default_rate,
        avg(ltv_60) FILTER (accepted AND issued AND isfinite(ltv_60)) AS mean_ltv
    FROM replayed GROUP BY score_limit, vendor_floor
)
SELECT * EXCLUDE (defaults), labelled_count >= 100 AND NOT EXISTS (
    SELECT rival.defaults * own.labelled_count - own.defaults * rival.labelled_count AS excess
    FROM policies AS rival
    WHERE rival.labelled_count >= 100 AND rival.accepted_count >= own.accepted_count AND excess <= 0
        AND (rival.accepted_count > own.accepted_count OR excess < 0)
) AS efficient
FROM policies AS own
