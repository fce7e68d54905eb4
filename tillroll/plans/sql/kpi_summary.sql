-- One row of headline figures.
WITH s AS (
  SELECT *, CAST(quantity AS DECIMAL(10,0)) * unit_price AS r
  FROM invoice_lines WHERE quantity > 0 AND unit_price > 0
), inv AS (
  SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS c
  FROM (SELECT DISTINCT invoice_no FROM invoice_lines)
), prod AS (
  SELECT description, CAST(SUM(quantity) AS BIGINT) AS q FROM s GROUP BY stock_code, description
  ORDER BY q DESC, stock_code ASC NULLS LAST, description ASC NULLS LAST LIMIT 1
), cust AS (
  SELECT customer_id, CAST(ROUND(SUM(r), 2) AS DECIMAL(38,2)) AS spend FROM s
  WHERE customer_id IS NOT NULL GROUP BY customer_id ORDER BY spend DESC, customer_id LIMIT 1
), tick AS (
  SELECT CASE WHEN COUNT(*) > 0 THEN
           CAST((2 * CAST(SUM(t) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) / 100 END AS a
  FROM (SELECT ROUND(SUM(r), 2) AS t FROM s GROUP BY invoice_no)
), bask AS (
  SELECT MIN(n) AS mn, MAX(n) AS mx,
         CASE WHEN COUNT(*) > 0 THEN
           CAST((200 * CAST(SUM(n) AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) / 100 END AS av
  FROM (SELECT COUNT(stock_code) AS n FROM s GROUP BY invoice_no)
), mon AS (
  SELECT year(invoice_ts) AS y, month(invoice_ts) AS m, CAST(ROUND(SUM(r), 2) AS DECIMAL(38,2)) AS rev
  FROM s GROUP BY 1, 2 ORDER BY rev DESC, y ASC NULLS LAST, m ASC NULLS LAST LIMIT 1
)
SELECT CAST(inv.n AS BIGINT) AS total_invoices,
       CAST((SELECT COUNT(DISTINCT customer_id) FROM s) AS BIGINT) AS unique_customers,
       CAST((SELECT ROUND(SUM(r), 2) FROM s) AS DECIMAL(38,2)) AS total_revenue,
       (SELECT description FROM prod) AS top_product_description,
       (SELECT q FROM prod) AS top_product_quantity,
       (SELECT customer_id FROM cust) AS top_customer_id,
       (SELECT spend FROM cust) AS top_customer_spend,
       CAST((SELECT a FROM tick) AS DECIMAL(38,2)) AS avg_ticket,
       CAST((SELECT mn FROM bask) AS BIGINT) AS min_lines,
       CAST((SELECT mx FROM bask) AS BIGINT) AS max_lines,
       CAST((SELECT av FROM bask) AS DECIMAL(38,2)) AS avg_lines,
       (SELECT printf('%04d-%02d', y, m) FROM mon) AS top_month,
       (SELECT rev FROM mon) AS top_month_revenue,
       CAST(CASE WHEN inv.n > 0 THEN CAST((20000 * CAST(inv.c AS HUGEINT) + inv.n) // (2 * inv.n) AS DECIMAL(38,0)) / 100 END
            AS DECIMAL(5,2)) AS return_pct
FROM inv
