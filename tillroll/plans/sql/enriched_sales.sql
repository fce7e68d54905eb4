-- Known-customer sale lines with the customer's summary.
WITH s AS (
  SELECT customer_id, invoice_no, stock_code, description, quantity, unit_price,
         CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(29,4)) AS revenue
  FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
), c AS (
  SELECT customer_id,
         CAST(ROUND(SUM(revenue), 2) AS DECIMAL(38,2)) AS total_spend,
         CAST(COUNT(invoice_no) AS BIGINT) AS line_count,
         CAST(CAST((2 * CAST(SUM(revenue) * 10000 AS HUGEINT) + 100 * COUNT(*)) // (200 * COUNT(*)) AS DECIMAL(38,0)) / 100
              AS DECIMAL(38,2)) AS avg_line_revenue
  FROM s GROUP BY customer_id
)
SELECT s.customer_id, s.invoice_no, s.stock_code, s.description, s.quantity, s.unit_price, s.revenue,
       c.total_spend, c.line_count, c.avg_line_revenue
FROM s JOIN c USING (customer_id)
