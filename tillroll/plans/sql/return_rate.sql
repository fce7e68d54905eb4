-- Return invoice numbers as a percentage of all invoice numbers.
WITH i AS (SELECT DISTINCT invoice_no FROM invoice_lines)
SELECT CAST(COUNT(*) AS BIGINT) AS total_invoices,
       CAST(COUNT(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) AS return_invoices,
       CAST(CASE WHEN COUNT(*) > 0 THEN
         CAST((20000 * CAST(COUNT(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS HUGEINT) + COUNT(*))
              // (2 * COUNT(*)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(5,2)) AS return_pct
FROM i
