-- Sale lines naming a customer.
SELECT * FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL
