-- Distinct invoice numbers over all lines; a null number counts once.
SELECT CAST(COUNT(*) AS BIGINT) AS total_invoices
FROM (SELECT DISTINCT invoice_no FROM invoice_lines)
