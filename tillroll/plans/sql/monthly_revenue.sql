-- Rounded sale revenue per calendar month.
SELECT CAST(year(invoice_ts) AS INTEGER) AS invoice_year, CAST(month(invoice_ts) AS INTEGER) AS invoice_month,
       CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS DECIMAL(38,2)) AS total_revenue
FROM invoice_lines WHERE quantity > 0 AND unit_price > 0
GROUP BY 1, 2
