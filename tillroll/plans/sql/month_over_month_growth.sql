-- Monthly revenue, the previous calendar month's revenue and the change, half away from zero.
WITH m AS (
  SELECT year(invoice_ts) * 12 + month(invoice_ts) - 1 AS idx, ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS rev
  FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND invoice_ts IS NOT NULL GROUP BY 1
)
SELECT CAST(a.idx // 12 AS INTEGER) AS invoice_year, CAST(a.idx % 12 + 1 AS INTEGER) AS invoice_month,
       CAST(a.rev AS DECIMAL(38,2)) AS total_revenue, CAST(b.rev AS DECIMAL(38,2)) AS prev_revenue,
       CAST(CASE WHEN b.rev IS NOT NULL AND b.rev <> 0 THEN
         sign(a.rev - b.rev) * sign(b.rev) *
         CAST((20000 * CAST(abs(a.rev - b.rev) * 100 AS HUGEINT) + CAST(abs(b.rev) * 100 AS HUGEINT))
              // (2 * CAST(abs(b.rev) * 100 AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(38,2)) AS growth_pct
FROM m a LEFT JOIN m b ON b.idx = a.idx - 1
