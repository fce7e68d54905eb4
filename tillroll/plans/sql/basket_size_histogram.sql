-- Sale invoices per number of coded lines.
SELECT line_count, CAST(COUNT(*) AS BIGINT) AS invoices FROM (
  SELECT CAST(COUNT(stock_code) AS BIGINT) AS line_count FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 GROUP BY invoice_no
) GROUP BY 1
