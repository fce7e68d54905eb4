-- Up to five codes for each stock code with the most similar sets of known buyers.
WITH item AS (
  SELECT DISTINCT customer_id, stock_code FROM invoice_lines
  WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL AND stock_code IS NOT NULL
), size AS (SELECT stock_code, COUNT(*) AS n FROM item GROUP BY 1
), pair AS (
  SELECT a.stock_code, b.stock_code AS similar_code, COUNT(*) AS common
  FROM item a JOIN item b ON a.customer_id = b.customer_id AND a.stock_code <> b.stock_code GROUP BY 1, 2
), scored AS (
  SELECT p.stock_code, similar_code, common / SQRT(CAST(a.n * b.n AS DOUBLE)) AS similarity
  FROM pair p JOIN size a ON a.stock_code = p.stock_code JOIN size b ON b.stock_code = similar_code
)
SELECT stock_code, ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY similarity DESC, similar_code) AS position, similar_code, similarity
FROM scored QUALIFY position <= 5
