-- Revenue, distinct invoices and lines of dated sale lines per sale_date.
SELECT CAST(invoice_ts AS DATE) AS sale_date, CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS DECIMAL(38,2)) AS total_revenue, CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(COUNT(*) AS BIGINT) AS lines
FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND invoice_ts IS NOT NULL GROUP BY 1
