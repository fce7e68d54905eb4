-- All lines, missing customers, countries and times replaced by the most frequent ones of the same invoice.
WITH customer AS (
  SELECT invoice_no, customer_id AS v FROM invoice_lines WHERE customer_id IS NOT NULL
  GROUP BY 1, 2 QUALIFY ROW_NUMBER() OVER (PARTITION BY invoice_no ORDER BY COUNT(*) DESC, v) = 1
), place AS (
  SELECT invoice_no, country AS v FROM invoice_lines WHERE country IS NOT NULL
  GROUP BY 1, 2 QUALIFY ROW_NUMBER() OVER (PARTITION BY invoice_no ORDER BY COUNT(*) DESC, v) = 1
), moment AS (
  SELECT invoice_no, invoice_ts AS v FROM invoice_lines WHERE invoice_ts IS NOT NULL
  GROUP BY 1, 2 QUALIFY ROW_NUMBER() OVER (PARTITION BY invoice_no ORDER BY COUNT(*) DESC, v) = 1
)
SELECT l.invoice_no, l.stock_code, l.description, l.quantity, COALESCE(l.invoice_ts, t.v) AS invoice_ts, l.unit_price,
       COALESCE(l.customer_id, c.v) AS customer_id, COALESCE(l.country, p.v) AS country,
       CAST(l.invoice_ts IS NULL AND t.v IS NOT NULL AS INT) + CAST(l.customer_id IS NULL AND c.v IS NOT NULL AS INT)
         + CAST(l.country IS NULL AND p.v IS NOT NULL AS INT) AS filled
FROM invoice_lines l LEFT JOIN customer c ON l.invoice_no = c.invoice_no
  LEFT JOIN place p ON l.invoice_no = p.invoice_no LEFT JOIN moment t ON l.invoice_no = t.invoice_no
