-- Units and value returned per stock code.
SELECT stock_code, CAST(-SUM(quantity) AS BIGINT) AS returned_units,
       CAST(ROUND(-SUM(CASE WHEN unit_price IS NOT NULL THEN CAST(quantity AS DECIMAL(10,0)) * unit_price END), 2) AS DECIMAL(38,2)) AS returned_value,
       CAST(COUNT(*) AS BIGINT) AS return_lines, CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS return_invoices
FROM invoice_lines WHERE starts_with(invoice_no, 'C') AND quantity < 0 GROUP BY stock_code
