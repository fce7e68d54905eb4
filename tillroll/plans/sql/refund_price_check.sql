-- Return lines priced above the highest price of the customer's latest sale of that code not after the return.
WITH dated AS (
  SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND invoice_ts IS NOT NULL
), sold AS (
  SELECT customer_id, stock_code, invoice_ts AS sold_ts, MAX(unit_price) AS paid_price
  FROM dated WHERE quantity > 0 AND unit_price > 0 GROUP BY ALL
)
SELECT r.invoice_no, r.customer_id, r.stock_code, r.invoice_ts, r.quantity, r.unit_price, s.paid_price,
       CAST(-CAST(r.quantity AS DECIMAL(11,0)) * (r.unit_price - s.paid_price) AS DECIMAL(30,4)) AS excess_refund
FROM dated r ASOF JOIN sold s
  ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND r.invoice_ts >= s.sold_ts
WHERE r.invoice_no LIKE 'C%' AND r.quantity < 0 AND r.unit_price > s.paid_price
