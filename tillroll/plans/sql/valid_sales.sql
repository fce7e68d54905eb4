-- Sale lines.
SELECT * FROM invoice_lines WHERE quantity > 0 AND unit_price > 0
