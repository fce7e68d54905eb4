-- Sale lines outside United Kingdom (exact text).
SELECT * FROM invoice_lines
WHERE quantity > 0 AND unit_price > 0 AND country IS NOT NULL AND country <> 'United Kingdom'
