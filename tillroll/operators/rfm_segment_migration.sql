WITH dates AS (
    SELECT CAST(unnest(generate_series(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 3 MONTH)) AS TIMESTAMP) AS t
), s AS (
    SELECT tenant_id, customer_id, t, sum(coalesce(amount, 0)) AS revenue,
           sum(CASE WHEN transaction_date >= t - INTERVAL 3 MONTH THEN coalesce(amount, 0) ELSE 0 END) AS spent,
           floor(epoch_us(t - max(transaction_date)) / 86400000000.0) AS recency,
           count(*) / greatest(1.0, floor(epoch_us(max(transaction_date) - min(transaction_date)) / 86400000000.0) / 30.0) AS frequency
    FROM receipts JOIN dates ON transaction_date < t
    WHERE customer_id IS NOT NULL GROUP BY 1, 2, 3
), scores AS (
    SELECT *,
           CASE WHEN recency <= 7 THEN 5 WHEN recency <= 30 THEN 4 WHEN recency <= 90 THEN 3 WHEN recency <= 180 THEN 2 ELSE 1 END AS r,
           CASE WHEN frequency <= 0.1 THEN 1 WHEN frequency <= 0.25 THEN 2 WHEN frequency <= 0.5 THEN 3 WHEN frequency <= 1 THEN 4 ELSE 5 END AS f,
           CASE WHEN revenue <= 1000 THEN 1 WHEN revenue <= 5000 THEN 2 WHEN revenue <= 15000 THEN 3 WHEN revenue <= 50000 THEN 4 ELSE 5 END AS m
    FROM s
), named AS (
    SELECT *,
           CASE WHEN 100 * r + 10 * f + m IN (555, 554, 545) THEN 'Чемпионы'
                WHEN 100 * r + 10 * f + m IN (455, 544, 454, 445, 444) THEN 'Лояльные'
                WHEN 100 * r + 10 * f + m IN (533, 433) THEN 'Потенциальные лояльные'
                WHEN 100 * r + 10 * f + m IN (333, 334, 343) THEN 'Требуют внимания'
                WHEN 100 * r + 10 * f + m IN (233, 223, 232, 322) THEN 'Засыпающие'
                WHEN 100 * r + 10 * f + m IN (222, 122, 212, 221) THEN 'В зоне риска'
                WHEN 100 * r + 10 * f + m IN (112, 121, 211) THEN 'Уходящие'
                WHEN 100 * r + 10 * f + m IN (111) THEN 'Потерянные'
                WHEN 100 * r + 10 * f + m IN (511, 512, 411, 412) THEN 'Новые'
                WHEN r >= 4 AND f >= 3 THEN 'Лояльные'
                WHEN r >= 4 THEN 'Новые'
                WHEN r IN (2, 3) THEN 'Засыпающие'
                ELSE 'Потерянные' END AS segment
    FROM scores
)
SELECT n.tenant_id, CAST(n.t AS DATE) AS as_of, p.segment AS from_segment, n.segment AS to_segment, count(*) AS buyers,
       CAST(sum(n.spent) AS DECIMAL(38,2)) AS revenue
FROM named n
LEFT JOIN named p ON p.tenant_id = n.tenant_id AND p.customer_id = n.customer_id AND p.t = n.t - INTERVAL 3 MONTH
WHERE n.t > TIMESTAMP '2021-01-01'
GROUP BY 1, 2, 3, 4
