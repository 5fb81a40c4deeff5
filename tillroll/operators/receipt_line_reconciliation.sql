WITH sold AS (
    SELECT l.tenant_id, l.transaction_id, coalesce(l.quantity * l.price, 0) AS value,
           NOT EXISTS (FROM products p WHERE p.tenant_id = l.tenant_id AND p.id = l.product_id) AS unknown
    FROM receipt_lines l
), parts AS (
    SELECT tenant_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month, 1 AS receipts, coalesce(amount, 0) AS amount,
           CASE WHEN NOT EXISTS (FROM sold s WHERE s.tenant_id = r.tenant_id AND s.transaction_id = r.id)
                THEN coalesce(amount, 0) ELSE 0 END AS no_line, 0 AS value, 0 AS unknown_value
    FROM receipts r
    UNION ALL
    SELECT s.tenant_id, CAST(date_trunc('month', r.transaction_date) AS DATE), 0, 0, 0, s.value, CASE WHEN s.unknown THEN s.value ELSE 0 END
    FROM sold s LEFT JOIN receipts r ON r.tenant_id = s.tenant_id AND r.id = s.transaction_id
)
SELECT tenant_id, month, CAST(sum(receipts) AS BIGINT) AS transactions, CAST(sum(amount) AS DECIMAL(38,2)) AS receipt_revenue,
       CAST(sum(no_line) AS DECIMAL(38,2)) AS no_line_revenue,
       CAST(CASE WHEN month IS NULL THEN 0 ELSE sum(amount) - sum(no_line) - sum(value) END AS DECIMAL(38,5)) AS adjustment,
       CAST(sum(value) AS DECIMAL(38,5)) AS line_revenue, CAST(sum(unknown_value) AS DECIMAL(38,5)) AS unknown_product_revenue
FROM parts GROUP BY 1, 2
