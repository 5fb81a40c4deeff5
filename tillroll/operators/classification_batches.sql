WITH c AS (
    SELECT tenant_id, id AS product_id, name,
           row_number() OVER (PARTITION BY tenant_id ORDER BY name COLLATE "binary" ASC NULLS LAST, id) AS position
    FROM products WHERE category IS NULL OR category = ''
)
SELECT tenant_id, product_id, name, (position - 1) // 10 + 1 AS batch_no, CAST((position - 1) % 10 + 1 AS INTEGER) AS slot
FROM c
