-- Lines of return invoices (upper-case C prefix).
SELECT * FROM invoice_lines WHERE starts_with(invoice_no, 'C')
