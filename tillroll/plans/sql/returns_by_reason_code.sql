-- Returned units and value per month and reason: service code, damaged goods or product.
SELECT CAST(YEAR(invoice_ts) AS INT) AS invoice_year, CAST(MONTH(invoice_ts) AS INT) AS invoice_month,
       CASE WHEN stock_code IN ('SHIPPING', 'ADJUST', 'SVCFEE', 'DISCOUNT', 'SAMPLES', 'CARRIAGE') THEN stock_code
            WHEN LOWER(description) LIKE '%damaged%' THEN 'DAMAGED' ELSE 'PRODUCT' END AS reason,
       CAST(-SUM(quantity) AS BIGINT) AS returned_units,
       CAST(ROUND(-SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS DECIMAL(38,2)) AS returned_value,
       COUNT(*) AS return_lines
FROM invoice_lines WHERE invoice_no LIKE 'C%' AND quantity < 0 GROUP BY ALL
