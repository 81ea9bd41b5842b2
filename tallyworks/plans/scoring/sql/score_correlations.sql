WITH names(name) AS (VALUES ('score'), ('vendor_score'), ('dpd_20_75')), long AS (
    UNPIVOT (
        SELECT application_id, score::DOUBLE AS score, vendor_score, dpd_20_75::DOUBLE AS dpd_20_75 FROM {{loan_book}}
    )
    ON score, vendor_score, dpd_20_75 INTO NAME name VALUE v
), pairs AS (
    SELECT x.name AS row_name, y.name AS column_name, count(*) AS pair_count,
        CASE WHEN min(x.v) < max(x.v) AND min(y.v) < max(y.v) THEN nullif(corr(x.v, y.v), 'NaN') END AS correlation
    FROM long AS x JOIN long AS y USING (application_id)
    GROUP BY 1, 2
)
SELECT row_name, column_name, coalesce(pair_count, 0) AS pair_count, correlation
FROM (SELECT name AS row_name, unnest(['score', 'vendor_score', 'dpd_20_75']) AS column_name FROM names)
LEFT JOIN pairs USING (row_name, column_name)
