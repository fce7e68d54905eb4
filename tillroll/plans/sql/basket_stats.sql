-- Min, max and exact half-up mean of coded sale lines per sale invoice.
WITH c AS (
  SELECT COUNT(stock_code) AS n FROM invoice_lines
  WHERE quantity > 0 AND unit_price > 0 GROUP BY invoice_no
)
SELECT CAST(MIN(n) AS BIGINT) AS min_lines, CAST(MAX(n) AS BIGINT) AS max_lines,
       CAST(CASE WHEN COUNT(*) > 0 THEN
         CAST((200 * CAST(SUM(n) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) / 100
       END AS DECIMAL(38,2)) AS avg_lines
FROM c
