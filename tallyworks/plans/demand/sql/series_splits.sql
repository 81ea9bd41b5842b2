WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY subcategory ORDER BY ds) - 1 AS day_no,
        count(*) OVER (PARTITION BY subcategory) AS n
    FROM {{demand_series}}
)
SELECT subcategory, ds, y, day_no,
    CASE WHEN day_no >= n * 9 // 10 THEN 'test' WHEN day_no < 3 THEN 'skipped' ELSE 'train' END AS fraction_role,
    CASE WHEN n - day_no <= 48 THEN 'test' ELSE 'train' END AS holdout_role
FROM numbered
