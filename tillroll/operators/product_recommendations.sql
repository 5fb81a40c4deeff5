WITH bought AS (
    SELECT DISTINCT l.tenant_id, l.transaction_id, l.product_id, r.customer_id
    FROM receipt_lines l
    JOIN receipts r ON r.tenant_id = l.tenant_id AND r.id = l.transaction_id
    JOIN products p ON p.tenant_id = l.tenant_id AND p.id = l.product_id
), basket AS (
    SELECT DISTINCT tenant_id, transaction_id, product_id FROM bought
), total AS (
    SELECT tenant_id, count(DISTINCT transaction_id) AS n FROM basket GROUP BY 1
), single AS (
    SELECT tenant_id, product_id, count(*) AS n FROM basket GROUP BY 1, 2
), pair AS (
    SELECT a.tenant_id, a.product_id AS a, b.product_id AS b, count(*) AS n
    FROM basket a JOIN basket b ON a.tenant_id = b.tenant_id AND a.transaction_id = b.transaction_id AND a.product_id <> b.product_id
    GROUP BY 1, 2, 3 HAVING count(*) >= 10
), lift AS (
    SELECT p.tenant_id, a, b,
           ((20000 * t.n::HUGEINT * p.n + x.n::HUGEINT * y.n) // (2 * x.n::HUGEINT * y.n))::DOUBLE / 10000 AS lift
    FROM pair p JOIN total t USING (tenant_id)
    JOIN single x ON x.tenant_id = p.tenant_id AND x.product_id = a
    JOIN single y ON y.tenant_id = p.tenant_id AND y.product_id = b
), owned AS (
    SELECT DISTINCT tenant_id, customer_id, product_id FROM bought WHERE customer_id IS NOT NULL
), scored AS (
    SELECT o.tenant_id, o.customer_id, l.b AS product_id, o.product_id AS because_product_id, l.lift AS score,
           row_number() OVER (PARTITION BY o.tenant_id, o.customer_id, l.b ORDER BY l.lift DESC, o.product_id) AS place
    FROM owned o JOIN lift l ON l.tenant_id = o.tenant_id AND l.a = o.product_id AND l.lift > 1
), best AS (
    SELECT s.*, row_number() OVER (PARTITION BY tenant_id, customer_id ORDER BY score DESC, product_id) AS rank
    FROM scored s ANTI JOIN owned o USING (tenant_id, customer_id, product_id)
    WHERE place = 1
)
SELECT tenant_id, customer_id, CAST(rank AS INTEGER) AS rank, product_id, because_product_id, score FROM best WHERE rank <= 5
