-- Groups of identical lines with more than one copy.
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country, CAST(COUNT(*) AS BIGINT) AS copies
FROM invoice_lines GROUP BY ALL HAVING COUNT(*) > 1
