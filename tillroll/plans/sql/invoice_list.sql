-- Distinct invoice numbers, null included once.
SELECT DISTINCT invoice_no FROM invoice_lines
