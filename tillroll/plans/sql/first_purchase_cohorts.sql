-- Active customers per (first-purchase month, activity month).
WITH a AS (SELECT DISTINCT customer_id, year(invoice_ts) * 12 + month(invoice_ts) - 1 AS m
           FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL),
f AS (SELECT customer_id, MIN(m) AS c FROM a GROUP BY 1)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort_month, printf('%04d-%02d', m // 12, m % 12 + 1) AS activity_month,
       CAST(m - c AS INTEGER) AS months_since, CAST(COUNT(*) AS BIGINT) AS active_customers
FROM a JOIN f USING (customer_id) GROUP BY c, m
