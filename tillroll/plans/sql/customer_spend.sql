-- Rounded spend per known customer.
SELECT customer_id,
       CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS DECIMAL(38,2)) AS total_spend
FROM invoice_lines
WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
GROUP BY customer_id
