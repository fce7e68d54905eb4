-- Rounded sale revenue and line count per exact country text.
SELECT country, CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS DECIMAL(38,2)) AS total_revenue, CAST(COUNT(*) AS BIGINT) AS lines
FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 GROUP BY country
