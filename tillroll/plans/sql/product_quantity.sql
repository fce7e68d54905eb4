-- Units per exact (stock_code, description) pair over sale lines.
SELECT stock_code, description, CAST(SUM(quantity) AS BIGINT) AS total_quantity
FROM invoice_lines
WHERE quantity > 0 AND unit_price > 0
GROUP BY stock_code, description
