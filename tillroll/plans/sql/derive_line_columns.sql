-- Every line with exact signed revenue and calendar month and year.
SELECT invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country,
       CAST(CAST(quantity AS DECIMAL(10,0)) * unit_price AS DECIMAL(29,4)) AS revenue,
       CAST(month(invoice_ts) AS INTEGER) AS invoice_month,
       CAST(year(invoice_ts) AS INTEGER) AS invoice_year
FROM invoice_lines
