-- Quintile scores on recency, frequency and money.
WITH r AS (
  SELECT customer_id, CAST(DATE '2024-01-01' - MAX(CAST(invoice_ts AS DATE)) AS INTEGER) AS rec,
         COUNT(DISTINCT invoice_no) AS fr, ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS mo
  FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL GROUP BY customer_id
), s AS (
  SELECT customer_id,
         CAST(NTILE(5) OVER (ORDER BY rec DESC, customer_id) AS INTEGER) AS r_score,
         CAST(NTILE(5) OVER (ORDER BY fr, customer_id) AS INTEGER) AS f_score,
         CAST(NTILE(5) OVER (ORDER BY mo, customer_id) AS INTEGER) AS m_score
  FROM r WHERE rec IS NOT NULL
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment FROM s
