WITH j AS (
    SELECT r.tenant_id, r.customer_id, l.product_id, sum(coalesce(l.quantity, 0)) AS units
    FROM receipt_lines l JOIN receipts r ON r.tenant_id = l.tenant_id AND r.id = l.transaction_id
    WHERE r.customer_id IS NOT NULL GROUP BY 1, 2, 3
), jp AS (
    SELECT j.*, p.name, p.category FROM j JOIN products p ON p.tenant_id = j.tenant_id AND p.id = j.product_id
), sku AS (
    SELECT tenant_id, customer_id, first(name ORDER BY units DESC, product_id) AS favorite_sku, count(*) AS sku_diversity
    FROM jp GROUP BY 1, 2
), cu AS (
    SELECT tenant_id, customer_id, category, sum(units) AS units FROM jp
    WHERE category IS NOT NULL AND category <> '' GROUP BY 1, 2, 3
), cat AS (
    SELECT tenant_id, customer_id, arg_min(category, (-units, category)) AS favorite_category,
           count(*) AS category_diversity
    FROM cu GROUP BY 1, 2
), buyers AS (
    SELECT DISTINCT tenant_id, customer_id FROM receipts WHERE customer_id IS NOT NULL
)
SELECT b.tenant_id, b.customer_id, s.favorite_sku, c.favorite_category,
       CAST(coalesce(s.sku_diversity, 0) AS INTEGER) AS sku_diversity,
       CAST(coalesce(c.category_diversity, 0) AS INTEGER) AS category_diversity,
       least(1.0, coalesce(c.category_diversity, 0) / 5.0) AS cross_sell_potential
FROM buyers b LEFT JOIN sku s USING (tenant_id, customer_id) LEFT JOIN cat c USING (tenant_id, customer_id)
