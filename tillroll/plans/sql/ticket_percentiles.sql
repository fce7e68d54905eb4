-- Nearest-rank percentiles of rounded invoice totals.
WITH t AS (SELECT ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS v FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 GROUP BY invoice_no),
o AS (SELECT v, ROW_NUMBER() OVER (ORDER BY v) AS k, COUNT(*) OVER () AS n FROM t)
SELECT CAST(MAX(CASE WHEN k = (25 * n + 99) // 100 THEN v END) AS DECIMAL(38,2)) AS p25,
       CAST(MAX(CASE WHEN k = (50 * n + 99) // 100 THEN v END) AS DECIMAL(38,2)) AS p50,
       CAST(MAX(CASE WHEN k = (75 * n + 99) // 100 THEN v END) AS DECIMAL(38,2)) AS p75,
       CAST(MAX(CASE WHEN k = (90 * n + 99) // 100 THEN v END) AS DECIMAL(38,2)) AS p90,
       CAST(MAX(CASE WHEN k = (99 * n + 99) // 100 THEN v END) AS DECIMAL(38,2)) AS p99
FROM o
