-- Coded sale lines per sale invoice.
SELECT invoice_no, CAST(COUNT(stock_code) AS BIGINT) AS line_count
FROM invoice_lines WHERE quantity > 0 AND unit_price > 0
GROUP BY invoice_no
