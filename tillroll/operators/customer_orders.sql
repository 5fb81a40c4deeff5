WITH units AS (
    SELECT tenant_id, transaction_id, sum(coalesce(quantity, 0)) AS items FROM receipt_lines GROUP BY 1, 2
)
SELECT r.tenant_id, r.id AS receipt_id, r.customer_id, r.transaction_date,
       CAST(coalesce(r.amount, 0) AS DECIMAL(18,2)) AS amount,
       CAST(coalesce(r.amount_before_discount, coalesce(r.amount, 0)) AS DECIMAL(18,2)) AS amount_before_discount,
       CAST(coalesce(u.items, 0) AS DECIMAL(38,3)) AS items_count
FROM receipts r LEFT JOIN units u ON u.tenant_id = r.tenant_id AND u.transaction_id = r.id
WHERE r.customer_id IS NOT NULL
