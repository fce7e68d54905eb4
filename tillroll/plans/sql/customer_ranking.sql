-- Customer summary with competition rank and row number by rounded spend.
WITH c AS (
  SELECT customer_id,
         CAST(ROUND(SUM(r), 2) AS DECIMAL(38,2)) AS total_spend,
         CAST(COUNT(invoice_no) AS BIGINT) AS line_count,
         CAST(CAST((2 * CAST(SUM(r) * 10000 AS HUGEINT) + 100 * COUNT(*)) // (200 * COUNT(*)) AS DECIMAL(38,0)) / 100
              AS DECIMAL(38,2)) AS avg_line_revenue
  FROM (SELECT customer_id, invoice_no, CAST(quantity AS DECIMAL(10,0)) * unit_price AS r
        FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL)
  GROUP BY customer_id
)
SELECT customer_id, total_spend, line_count, avg_line_revenue,
       CAST(RANK() OVER (ORDER BY total_spend DESC) AS INTEGER) AS rank,
       CAST(ROW_NUMBER() OVER (ORDER BY total_spend DESC, customer_id ASC) AS INTEGER) AS row_number
FROM c
