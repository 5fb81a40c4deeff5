WITH bought AS (
    SELECT l.tenant_id, l.discount_id, r.id, r.customer_id, l.quantity * l.price AS revenue,
           l.quantity * (l.price_before_discount - l.price) AS discount
    FROM receipt_lines l JOIN receipts r ON r.tenant_id = l.tenant_id AND r.id = l.transaction_id
    WHERE l.discount_id IS NOT NULL
), firsts AS (
    SELECT tenant_id, customer_id, arg_min(id, (transaction_date, id)) AS id, count(*) > 1 AS returned
    FROM receipts WHERE customer_id IS NOT NULL GROUP BY 1, 2
)
SELECT b.tenant_id, b.discount_id, any_value(d.name) AS discount_name, count(DISTINCT b.id) AS transactions,
       count(DISTINCT b.customer_id) AS customers, CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,5)) AS revenue,
       CAST(coalesce(sum(discount), 0) AS DECIMAL(38,5)) AS discount_amount,
       count(DISTINCT f.customer_id) AS new_customers, count(DISTINCT f.customer_id) FILTER (f.returned) AS returning_customers
FROM bought b
LEFT JOIN firsts f ON f.tenant_id = b.tenant_id AND f.customer_id = b.customer_id AND f.id = b.id
LEFT JOIN discounts d ON d.tenant_id = b.tenant_id AND d.id = b.discount_id
GROUP BY 1, 2
