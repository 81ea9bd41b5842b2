SELECT segment, band,
    format('{:,}', round_even(TRY_CAST(COLUMNS('_count|_debt|_score') AS DECIMAL(37, 7)), 0)::BIGINT),
    round_even(TRY_CAST(COLUMNS('_rate|_surplus|_ltv') * 100 AS DECIMAL(37, 7)), 1)::DECIMAL(37, 1)::VARCHAR || '%'
FROM {{score_band_analysis}}
