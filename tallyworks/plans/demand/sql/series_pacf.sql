WITH RECURSIVE series AS (
    SELECT subcategory, m, list(r ORDER BY lag_days) AS r FROM {{change_correlations}} GROUP BY subcategory, m
), solved AS (
    SELECT subcategory, m, r, 1 AS k, [r[1]] AS phi FROM series
    UNION ALL
    SELECT subcategory, m, r, k + 1, [phi[j] - added * phi[k + 1 - j] FOR j IN range(1, k + 1)] || [added]
    FROM (
        SELECT *, (r[k + 1] - list_sum([phi[j] * r[k + 1 - j] FOR j IN range(1, k + 1)]))
            / (1 - list_sum([phi[j] * r[j] FOR j IN range(1, k + 1)])) AS added
        FROM solved
        WHERE k < 10
    )
)
SELECT subcategory, k AS lag_days, phi[k] AS pacf, 1.96 / sqrt(m) AS band, abs(pacf) > band AS significant FROM solved
