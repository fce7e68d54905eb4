-- Stock codes linked by shared descriptions, with the smallest code of each group.
WITH RECURSIVE sales AS (
  SELECT stock_code, LOWER(TRIM(description)) AS article, SUM(quantity) AS units FROM invoice_lines
  WHERE quantity > 0 AND unit_price > 0 AND stock_code IS NOT NULL AND description IS NOT NULL GROUP BY ALL
), linked AS (SELECT DISTINCT a.stock_code AS a, b.stock_code AS b FROM sales a JOIN sales b USING (article)
), reached AS (SELECT a, b FROM linked UNION SELECT r.a, l.b FROM reached r JOIN linked l ON r.b = l.a
), grouped AS (SELECT a AS stock_code, MIN(b) AS product_group FROM reached GROUP BY a
), totals AS (
  SELECT product_group, COUNT(DISTINCT stock_code) AS group_codes, CAST(SUM(units) AS BIGINT) AS group_units
  FROM grouped JOIN sales USING (stock_code) GROUP BY 1
)
SELECT stock_code, product_group, group_codes, group_units FROM grouped JOIN totals USING (product_group)
