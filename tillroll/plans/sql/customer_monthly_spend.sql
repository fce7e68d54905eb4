-- Spend, invoices and lines per known customer and month.
SELECT customer_id, CAST(year(invoice_ts) AS INTEGER) AS invoice_year, CAST(month(invoice_ts) AS INTEGER) AS invoice_month,
       CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS DECIMAL(38,2)) AS spend, CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(COUNT(*) AS BIGINT) AS lines
FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL GROUP BY 1, 2, 3
