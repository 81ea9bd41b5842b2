WITH loans AS (
    SELECT segment, unnest(['score', 'vendor_score']) AS score_type,
        unnest([score::DOUBLE, -vendor_score]) AS risk, dpd_20_75
    FROM {{segmented_loans}}
), levels AS (
    SELECT segment, score_type, risk, count(*) FILTER (dpd_20_75 = 1) AS bad, count(*) FILTER (dpd_20_75 = 0) AS good
    FROM loans
    WHERE risk IS NOT NULL AND dpd_20_75 IN (0, 1)
    GROUP BY ALL
), compared AS (
    SELECT segment, score_type, this.risk, this.bad, this.good,
        sum(other.good * CASE WHEN other.risk < this.risk THEN 1 WHEN other.risk = this.risk THEN 0.5 ELSE 0 END)
            AS beaten,
        sum(other.bad) FILTER (other.risk <= this.risk) / nullif(sum(other.bad), 0)
            - sum(other.good) FILTER (other.risk <= this.risk) / nullif(sum(other.good), 0) AS distance
    FROM levels AS this JOIN levels AS other USING (segment, score_type)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT segment, score_type, coalesce(sum(bad), 0)::BIGINT AS bad_count, coalesce(sum(good), 0)::BIGINT AS good_count,
    sum(bad * beaten::DOUBLE) / nullif(sum(bad) * sum(good), 0) AS auc, max(abs(distance)) AS ks
FROM (
    SELECT segment, unnest(['score', 'vendor_score']) AS score_type
    FROM unnest(['all', 'first', 'repeat']) AS segments(segment)
)
LEFT JOIN compared USING (segment, score_type)
GROUP BY segment, score_type
