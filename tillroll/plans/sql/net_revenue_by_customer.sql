-- Per known customer: gross sales, returned value and net.
WITH a AS (
  SELECT customer_id,
         COALESCE(ROUND(SUM(CASE WHEN quantity > 0 AND unit_price > 0 THEN CAST(quantity AS DECIMAL(10,0)) * unit_price END), 2), 0) AS g,
         COALESCE(ROUND(-SUM(CASE WHEN starts_with(invoice_no, 'C') AND quantity < 0 AND unit_price > 0 THEN CAST(quantity AS DECIMAL(10,0)) * unit_price END), 2), 0) AS r
  FROM invoice_lines
  WHERE customer_id IS NOT NULL AND ((quantity > 0 AND unit_price > 0) OR (starts_with(invoice_no, 'C') AND quantity < 0 AND unit_price > 0))
  GROUP BY customer_id
)
SELECT customer_id, CAST(g AS DECIMAL(38,2)) AS gross_sales, CAST(r AS DECIMAL(38,2)) AS returns_value,
       CAST(g - r AS DECIMAL(38,2)) AS net_revenue FROM a
