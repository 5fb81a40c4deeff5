WITH c AS (SELECT tenant_id, count(*) AS n FROM customers GROUP BY 1),
p AS (SELECT tenant_id, count(*) AS n FROM products GROUP BY 1),
s AS (SELECT tenant_id, count(*) AS n FROM stores GROUP BY 1),
e AS (SELECT tenant_id, count(*) AS n FROM employees GROUP BY 1),
g AS (SELECT tenant_id, count(*) AS n FROM customer_groups GROUP BY 1),
d AS (SELECT tenant_id, count(*) AS n FROM discounts GROUP BY 1),
r AS (SELECT tenant_id, count(*) AS n, count(DISTINCT customer_id) AS buyers FROM receipts GROUP BY 1),
l AS (SELECT tenant_id, count(*) AS n FROM receipt_lines GROUP BY 1),
i AS (SELECT tenant_id, max(finished_at) AS last_import FROM import_logs WHERE status = 'success' GROUP BY 1)
SELECT t.id AS tenant_id, coalesce(c.n, 0) AS customers, coalesce(p.n, 0) AS products, coalesce(s.n, 0) AS stores,
       coalesce(e.n, 0) AS employees, coalesce(g.n, 0) AS customer_groups, coalesce(d.n, 0) AS discounts,
       coalesce(r.n, 0) AS transactions, coalesce(l.n, 0) AS transaction_items,
       coalesce(r.buyers, 0) AS customers_with_metrics,
       CASE WHEN coalesce(c.n, 0) > 0 THEN rh(100.0 * coalesce(r.buyers, 0) / c.n, 1) ELSE 0.0 END AS metrics_pct,
       i.last_import
FROM tenants t
LEFT JOIN c ON c.tenant_id = t.id LEFT JOIN p ON p.tenant_id = t.id LEFT JOIN s ON s.tenant_id = t.id
LEFT JOIN e ON e.tenant_id = t.id LEFT JOIN g ON g.tenant_id = t.id LEFT JOIN d ON d.tenant_id = t.id
LEFT JOIN r ON r.tenant_id = t.id LEFT JOIN l ON l.tenant_id = t.id LEFT JOIN i ON i.tenant_id = t.id
