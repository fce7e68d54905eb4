-- Share of return invoice numbers per country.
WITH d AS (SELECT DISTINCT country, invoice_no FROM invoice_lines)
SELECT country, CAST(COUNT(*) AS BIGINT) AS total_invoices,
       CAST(COUNT(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) AS return_invoices,
       CAST(CAST((20000 * CAST(COUNT(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(5,2)) AS return_pct
FROM d GROUP BY country
