-- Sale lines priced more than three times above or below their code's exact median price.
WITH s AS (SELECT * FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND stock_code IS NOT NULL),
o AS (SELECT stock_code, unit_price, ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY unit_price) AS k,
             COUNT(*) OVER (PARTITION BY stock_code) AS n FROM s),
m AS (SELECT stock_code, CAST(SUM(unit_price) AS DECIMAL(38,5)) / COUNT(*) AS med FROM o
      WHERE k IN ((n + 1) // 2, n // 2 + 1) GROUP BY stock_code)
SELECT s.invoice_no, s.stock_code, s.invoice_ts, s.unit_price, CAST(m.med AS DECIMAL(19,5)) AS median_price
FROM s JOIN m USING (stock_code)
WHERE s.unit_price > 3 * m.med OR 3 * s.unit_price < m.med
