SELECT tenant_id, coalesce(category, 'Не классифицировано') AS category, count(*) AS products
FROM products GROUP BY 1, 2
