-- Revenue and units per stock code with a competition rank on rounded revenue.
WITH p AS (
  SELECT stock_code, CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS DECIMAL(38,2)) AS total_revenue, CAST(SUM(quantity) AS BIGINT) AS total_quantity
  FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND stock_code IS NOT NULL GROUP BY stock_code
)
SELECT stock_code, total_revenue, total_quantity, CAST(RANK() OVER (ORDER BY total_revenue DESC) AS INTEGER) AS revenue_rank FROM p
