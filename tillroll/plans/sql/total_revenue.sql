-- Gross sale revenue rounded half up to pence.
SELECT CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS DECIMAL(38,2)) AS total_revenue
FROM invoice_lines
WHERE quantity > 0 AND unit_price > 0
