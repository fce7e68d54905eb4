-- Share of sale revenue and lines without a customer.
WITH s AS (
  SELECT COUNT(*) FILTER (WHERE customer_id IS NULL) AS al, COUNT(*) AS tl,
         SUM(CASE WHEN customer_id IS NULL THEN CAST(quantity AS DECIMAL(10,0)) * unit_price ELSE 0 END) AS a, SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS t
  FROM invoice_lines WHERE quantity > 0 AND unit_price > 0
)
SELECT CAST(al AS BIGINT) AS anonymous_lines, CAST(tl AS BIGINT) AS total_lines,
       CAST(ROUND(a, 2) AS DECIMAL(38,2)) AS anonymous_revenue, CAST(ROUND(t, 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(CASE WHEN t > 0 THEN CAST((20000 * CAST(a * 10000 AS HUGEINT) + CAST(t * 10000 AS HUGEINT))
            // (2 * CAST(t * 10000 AS HUGEINT)) AS DECIMAL(38,0)) / 100 END AS DECIMAL(5,2)) AS anonymous_pct
FROM s
