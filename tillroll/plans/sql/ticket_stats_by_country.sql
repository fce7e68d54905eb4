-- Rounded invoice totals per country: count, exact half-up mean, min and max.
WITH t AS (
  SELECT country, ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS ticket FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND invoice_no IS NOT NULL GROUP BY country, invoice_no
)
SELECT country, CAST(COUNT(*) AS BIGINT) AS invoices,
       CAST(CAST((2 * CAST(SUM(ticket) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS avg_ticket,
       CAST(MIN(ticket) AS DECIMAL(38,2)) AS min_ticket, CAST(MAX(ticket) AS DECIMAL(38,2)) AS max_ticket
FROM t GROUP BY country
