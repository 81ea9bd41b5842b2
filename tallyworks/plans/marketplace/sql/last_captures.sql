-- The rows of each SKU's last snapshot of each day, in the warehouses that count.
WITH timed AS (
    SELECT *, created_at::DATE AS stock_date, max(created_at) OVER (PARTITION BY sku, created_at::DATE) AS latest
    FROM wb_stock
)
SELECT timed.*, org
FROM timed LEFT JOIN {{organisation_labels}} USING (organization_id)
WHERE hour(created_at) = hour(latest) AND minute(latest) - minute(created_at) <= 4
    AND warehouse_name <> 'Санкт-Петербург Шушары'
