-- Known customers with no purchase in the 90 days before 2024-01-01.
SELECT customer_id, MAX(CAST(invoice_ts AS DATE)) AS last_purchase,
       CAST(DATE '2024-01-01' - MAX(CAST(invoice_ts AS DATE)) AS INTEGER) AS days_since,
       DATE '2024-01-01' - MAX(CAST(invoice_ts AS DATE)) > 90 AS churned
FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY customer_id
