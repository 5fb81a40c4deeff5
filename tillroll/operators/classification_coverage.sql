WITH g AS (
    SELECT tenant_id, count(*) AS total_products, count(category) AS classified,
           epoch_us(max(classified_at) - min(classified_at)) / 1e6 AS span
    FROM products GROUP BY 1
)
SELECT tenant_id, total_products, classified, rh(100.0 * classified / total_products, 1) AS classified_pct,
       CASE WHEN classified > 0 AND classified < total_products AND span > 0
            THEN CAST(trunc((total_products - classified) / (classified / span)) AS BIGINT) END AS eta_seconds
FROM g
