-- Recency, frequency and money per known customer as of 2024-01-01.
SELECT customer_id, MAX(CAST(invoice_ts AS DATE)) AS last_purchase,
       CAST(DATE '2024-01-01' - MAX(CAST(invoice_ts AS DATE)) AS INTEGER) AS recency_days,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS frequency, CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS DECIMAL(38,2)) AS monetary
FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL GROUP BY customer_id
