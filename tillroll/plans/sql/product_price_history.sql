-- Each (stock code, price) sold at, with first and last time and line count.
SELECT stock_code, unit_price, MIN(invoice_ts) AS first_seen, MAX(invoice_ts) AS last_seen, CAST(COUNT(*) AS BIGINT) AS lines
FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND stock_code IS NOT NULL AND invoice_ts IS NOT NULL GROUP BY 1, 2
