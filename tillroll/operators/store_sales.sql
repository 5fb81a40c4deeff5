SELECT r.tenant_id, r.store_id, any_value(s.name) AS store_name, count(*) AS transactions,
       count(DISTINCT r.customer_id) AS customers,
       CAST(coalesce(sum(r.amount), 0) AS DECIMAL(38,2)) AS revenue,
       coalesce(avg(CAST(r.amount AS DOUBLE)), 0) AS avg_check,
       coalesce(avg(r.duration_seconds) FILTER (r.duration_seconds >= 0), 0) AS avg_duration_seconds
FROM receipts r LEFT JOIN stores s ON s.tenant_id = r.tenant_id AND s.id = r.store_id
GROUP BY 1, 2
