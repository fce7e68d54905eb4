-- All lines with the most frequent spelling of their country and the most frequent description of their code.
WITH spelling AS (
  SELECT LOWER(TRIM(country)) AS k, TRIM(country) AS v FROM invoice_lines WHERE country IS NOT NULL
  GROUP BY 1, 2 QUALIFY ROW_NUMBER() OVER (PARTITION BY k ORDER BY COUNT(*) DESC, v) = 1
), name AS (
  SELECT stock_code, TRIM(description) AS v FROM invoice_lines
  WHERE quantity > 0 AND unit_price > 0 AND stock_code IS NOT NULL AND description IS NOT NULL
  GROUP BY 1, 2 QUALIFY ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY COUNT(*) DESC, v) = 1
)
SELECT l.invoice_no, l.stock_code, l.description, l.quantity, l.invoice_ts, l.unit_price, l.customer_id,
       s.v AS country, n.v AS product_name
FROM invoice_lines l LEFT JOIN spelling s ON LOWER(TRIM(l.country)) = s.k LEFT JOIN name n USING (stock_code)
