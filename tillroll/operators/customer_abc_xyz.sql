WITH units AS (
    SELECT tenant_id, transaction_id, sum(coalesce(quantity, 0)) AS items FROM receipt_lines GROUP BY 1, 2
), o AS (
    SELECT r.tenant_id, r.customer_id, r.id, r.transaction_date AS ts, coalesce(r.amount, 0) AS amount,
           coalesce(u.items, 0) AS items
    FROM receipts r LEFT JOIN units u ON u.tenant_id = r.tenant_id AND u.transaction_id = r.id
    WHERE r.customer_id IS NOT NULL
), gaps AS (
    SELECT tenant_id, customer_id,
           floor(epoch_us(ts - lag(ts) OVER (PARTITION BY tenant_id, customer_id ORDER BY ts)) / 86400000000.0) AS gap
    FROM o
), gs AS (
    SELECT tenant_id, customer_id, count(gap) AS n_gap, avg(gap) AS avg_gap, median(gap) AS med_gap,
           stddev_pop(gap) AS std_gap
    FROM gaps GROUP BY 1, 2
), b AS (
    SELECT tenant_id, customer_id, count(*) AS n, sum(amount) AS revenue, sum(items) AS items,
           min(ts) AS first_ts, max(ts) AS last_ts, avg(amount)::DOUBLE AS avg_check, max(amount) AS max_check,
           min(amount) AS min_check, stddev_pop(amount::DOUBLE) AS std_check,
           count(DISTINCT date_trunc('month', ts)) AS active_months,
           count(*) FILTER (WHERE ts >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY) AS recent_n,
           coalesce(sum(amount) FILTER (WHERE ts >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY), 0) AS recent_rev,
           count(*) FILTER (WHERE ts >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 180 DAY
                              AND ts < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY) AS prev_n,
           coalesce(sum(amount) FILTER (WHERE ts >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 180 DAY
                                          AND ts < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY), 0) AS prev_rev
    FROM o GROUP BY 1, 2
), m0 AS (
    SELECT b.*,
           floor(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - last_ts) / 86400000000.0) AS recency,
           floor(epoch_us(TIMESTAMP '2025-01-01 00:00:00' - first_ts) / 86400000000.0) AS age,
           n / greatest(1.0, floor(epoch_us(last_ts - first_ts) / 86400000000.0) / 30.0) AS frequency,
           gs.n_gap, gs.avg_gap AS g_avg, gs.med_gap AS g_med, gs.std_gap AS g_std
    FROM b JOIN gs USING (tenant_id, customer_id)
), m1 AS (
    SELECT *,
           CASE WHEN n_gap > 0 THEN g_avg ELSE age END AS avg_gap,
           CASE WHEN n_gap > 0 THEN g_med ELSE age END AS med_gap,
           CASE WHEN n_gap > 1 THEN g_std ELSE 0 END AS std_gap,
           CASE WHEN recency <= 7 THEN 5 WHEN recency <= 30 THEN 4 WHEN recency <= 90 THEN 3
                WHEN recency <= 180 THEN 2 ELSE 1 END AS r_score,
           CASE WHEN frequency <= 0.1 THEN 1 WHEN frequency <= 0.25 THEN 2 WHEN frequency <= 0.5 THEN 3
                WHEN frequency <= 1 THEN 4 ELSE 5 END AS f_score,
           CASE WHEN revenue <= 1000 THEN 1 WHEN revenue <= 5000 THEN 2 WHEN revenue <= 15000 THEN 3
                WHEN revenue <= 50000 THEN 4 ELSE 5 END AS m_score
    FROM m0
), m AS (
    SELECT *,
           100 * r_score + 10 * f_score + m_score AS rfm_score,
           CASE WHEN avg_gap > 0 THEN recency / avg_gap ELSE recency / 30.0 END AS sleep_factor,
           CASE WHEN avg_gap > 0 THEN 1.0 / (1.0 + std_gap / avg_gap) ELSE 0 END AS regularity
    FROM m1
), seg AS (
    SELECT *,
           CASE WHEN rfm_score IN (555, 554, 545) THEN 'Чемпионы'
                WHEN rfm_score IN (455, 544, 454, 445, 444) THEN 'Лояльные'
                WHEN rfm_score IN (533, 433) THEN 'Потенциальные лояльные'
                WHEN rfm_score IN (333, 334, 343) THEN 'Требуют внимания'
                WHEN rfm_score IN (233, 223, 232, 322) THEN 'Засыпающие'
                WHEN rfm_score IN (222, 122, 212, 221) THEN 'В зоне риска'
                WHEN rfm_score IN (112, 121, 211) THEN 'Уходящие'
                WHEN rfm_score IN (111) THEN 'Потерянные'
                WHEN rfm_score IN (511, 512, 411, 412) THEN 'Новые'
                WHEN r_score >= 4 AND f_score >= 3 THEN 'Лояльные'
                WHEN r_score >= 4 THEN 'Новые'
                WHEN r_score IN (2, 3) THEN 'Засыпающие'
                ELSE 'Потерянные' END AS rfm_segment,
           age <= 30 AS is_new, sleep_factor >= 3 AS is_churned,
           sleep_factor >= 1.5 AND sleep_factor < 3 AS is_sleeping,
           1 - least(1.0, sleep_factor / 3.0) AS prob_alive
    FROM m
)
, q AS (
    SELECT tenant_id, quantile_cont(revenue::DOUBLE, 0.5) AS p50, quantile_cont(revenue::DOUBLE, 0.8) AS p80,
           sum(revenue) AS total
    FROM seg GROUP BY 1
), x AS (
    SELECT s.tenant_id, s.customer_id,
           CASE WHEN revenue >= p80 THEN 'A' WHEN revenue >= p50 THEN 'B' ELSE 'C' END AS abc,
           CASE WHEN regularity >= 0.7 THEN 'X' WHEN regularity >= 0.4 THEN 'Y' ELSE 'Z' END AS xyz,
           CASE WHEN total > 0 THEN revenue::DOUBLE / total::DOUBLE ELSE 0 END AS share
    FROM seg s JOIN q USING (tenant_id)
)
SELECT tenant_id, customer_id, abc AS abc_segment, xyz AS xyz_segment, abc || xyz AS abc_xyz_segment,
       rh(share, 4) AS profit_contribution, rh(100 * share, 2) AS cumulative_percentile
FROM x
