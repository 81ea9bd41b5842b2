-- The seller's organisations by id.
SELECT * FROM (VALUES
    (12, 'Организация 1'), (13, 'Организация 2'), (14, 'Организация 3'), (16, 'Организация 4'), (49, 'Организация 5')
) AS labels(organization_id, org)
