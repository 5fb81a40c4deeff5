SELECT r.tenant_id, r.employee_id, any_value(e.name) AS employee_name, count(*) AS transactions,
       CAST(coalesce(sum(r.amount), 0) AS DECIMAL(38,2)) AS revenue,
       coalesce(avg(CAST(r.amount AS DOUBLE)), 0) AS avg_check,
       count(*) FILTER (r.amount < r.amount_before_discount) AS discounted_transactions,
       rh(100.0 * count(*) FILTER (r.amount < r.amount_before_discount) / count(*), 2) AS discount_rate,
       rh(100.0 * coalesce(sum(r.amount_before_discount - r.amount), 0)
          / coalesce(nullif(sum(r.amount_before_discount), 0), 1), 2) AS discount_to_revenue_ratio
FROM receipts r LEFT JOIN employees e ON e.tenant_id = r.tenant_id AND e.id = r.employee_id
GROUP BY 1, 2
