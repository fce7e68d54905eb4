-- Gaps in days between a known customer's distinct purchase dates.
WITH d AS (SELECT DISTINCT customer_id, CAST(invoice_ts AS DATE) AS day
           FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL),
g AS (SELECT customer_id, day, day - LAG(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM d)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS purchase_days, CAST(MIN(gap) AS INTEGER) AS min_gap_days,
       CAST(MAX(gap) AS INTEGER) AS max_gap_days, CAST(MAX(day) - MIN(day) AS DOUBLE) / (COUNT(*) - 1) AS mean_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
