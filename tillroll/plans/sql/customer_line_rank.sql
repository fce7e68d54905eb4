-- Known customers ranked by number of sale lines with an invoice number.
WITH c AS (
  SELECT customer_id, CAST(COUNT(invoice_no) AS BIGINT) AS line_count
  FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
  GROUP BY customer_id
)
SELECT customer_id, line_count,
       CAST(RANK() OVER (ORDER BY line_count DESC) AS INTEGER) AS rank,
       CAST(ROW_NUMBER() OVER (ORDER BY line_count DESC, customer_id ASC) AS INTEGER) AS row_number
FROM c
