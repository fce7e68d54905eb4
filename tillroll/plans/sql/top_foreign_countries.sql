-- Five countries outside United Kingdom with the most rounded sale revenue.
SELECT country, total_revenue FROM (
  SELECT country,
         CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS DECIMAL(38,2)) AS total_revenue
  FROM invoice_lines
  WHERE quantity > 0 AND unit_price > 0 AND country IS NOT NULL AND country <> 'United Kingdom'
  GROUP BY country
) ORDER BY total_revenue DESC, country ASC LIMIT 5
