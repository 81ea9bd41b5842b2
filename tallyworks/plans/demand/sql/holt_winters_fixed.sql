-- Each series is smoothed above its lowest value, so that a high level costs no digits.
WITH RECURSIVE series AS (
    SELECT subcategory, lowest, max(ds) - 48 AS origin, count(*) - 48 AS n, list(y - lowest ORDER BY ds) AS y
    FROM (SELECT *, min(y) OVER (PARTITION BY subcategory) AS lowest FROM {{demand_series}})
    GROUP BY subcategory, lowest
    HAVING count(*) >= 96
), states AS (
    SELECT subcategory, 0 AS t, level, (list_avg(y[25:48]) - level) / 24 AS trend, [v - level FOR v IN y[1:24]] AS s,
        0::DOUBLE AS sse
    FROM (SELECT *, list_avg(y[1:24]) AS level FROM series)
    UNION ALL
    SELECT subcategory, t + 1, level + trend + 0.3 * e, trend + 0.01 * e, s[2:] || [s[1] + 0.1 * e], sse + e * e
    FROM (SELECT states.*, y[t + 1] - level - trend - s[1] AS e FROM states JOIN series USING (subcategory) WHERE t < n)
)
SELECT subcategory, step, origin + step AS ds, lowest + y[n + step] AS actual,
    lowest + level + step * trend + s[(step - 1) % 24 + 1] AS forecast, sse
FROM (SELECT *, unnest(range(1, 49))::INT AS step FROM states JOIN series USING (subcategory) WHERE t = n)
