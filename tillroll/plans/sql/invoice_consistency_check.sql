-- Invoices whose lines disagree on customer, country or time (null counted as a value).
SELECT invoice_no,
       CAST(COUNT(DISTINCT customer_id) + MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT country) + MAX(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS countries,
       CAST(COUNT(DISTINCT invoice_ts) + MAX(CASE WHEN invoice_ts IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS timestamps
FROM invoice_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
HAVING customers > 1 OR countries > 1 OR timestamps > 1
