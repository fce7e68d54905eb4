-- Mean (exact, rounded half up once), min and max of rounded invoice totals.
WITH t AS (
  SELECT ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS total
  FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 GROUP BY invoice_no
)
SELECT CAST(CASE WHEN COUNT(*) > 0 THEN
         CAST((2 * CAST(SUM(total) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) / 100
       END AS DECIMAL(38,2)) AS avg_ticket,
       CAST(MIN(total) AS DECIMAL(38,2)) AS min_ticket,
       CAST(MAX(total) AS DECIMAL(38,2)) AS max_ticket
FROM t
