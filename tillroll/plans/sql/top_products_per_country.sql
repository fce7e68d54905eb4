-- Three best-selling codes by units per country.
WITH p AS (
  SELECT country, stock_code, CAST(SUM(quantity) AS BIGINT) AS total_quantity
  FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND country IS NOT NULL AND stock_code IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY country ORDER BY total_quantity DESC, stock_code) AS INTEGER) AS position FROM p
)
SELECT country, position, stock_code, total_quantity FROM r WHERE position <= 3
