-- Share of return invoice numbers per month.
WITH d AS (SELECT DISTINCT CAST(year(invoice_ts) AS INTEGER) AS invoice_year, CAST(month(invoice_ts) AS INTEGER) AS invoice_month, invoice_no FROM invoice_lines)
SELECT invoice_year, invoice_month, CAST(COUNT(*) AS BIGINT) AS total_invoices,
       CAST(COUNT(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) AS return_invoices,
       CAST(CAST((20000 * CAST(COUNT(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(5,2)) AS return_pct
FROM d GROUP BY invoice_year, invoice_month
