-- Distinct known customers with a sale line.
SELECT CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS unique_customers
FROM invoice_lines
WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
