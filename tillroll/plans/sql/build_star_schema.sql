-- Row counts of the five tables of the star schema.
SELECT 'customer' AS table_name, COUNT(*) AS rows FROM (SELECT DISTINCT customer_id FROM invoice_lines)
UNION ALL SELECT 'product', COUNT(*) FROM (SELECT DISTINCT stock_code, description FROM invoice_lines)
UNION ALL SELECT 'country', COUNT(*) FROM (SELECT DISTINCT country FROM invoice_lines)
UNION ALL SELECT 'calendar', COALESCE(MAX(invoice_ts::DATE) - MIN(invoice_ts::DATE) + 1, 0) + MAX((invoice_ts IS NULL)::INT) FROM invoice_lines
UNION ALL SELECT 'lines', COUNT(*) FROM invoice_lines
