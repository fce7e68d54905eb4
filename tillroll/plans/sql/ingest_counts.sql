-- All, sale and return line counts.
SELECT CAST(COUNT(*) AS BIGINT) AS raw_rows,
       CAST(COUNT(*) FILTER (WHERE quantity > 0 AND unit_price > 0) AS BIGINT) AS sale_rows,
       CAST(COUNT(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) AS return_rows
FROM invoice_lines
