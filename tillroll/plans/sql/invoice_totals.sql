-- Rounded sale revenue per invoice; a null invoice number is one group.
SELECT invoice_no,
       CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS DECIMAL(38,2)) AS invoice_total
FROM invoice_lines
WHERE quantity > 0 AND unit_price > 0
GROUP BY invoice_no
