-- Codes with several exact descriptions, the most common one and its share.
WITH c AS (SELECT stock_code, description, COUNT(*) AS n FROM invoice_lines
           WHERE stock_code IS NOT NULL AND description IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY n DESC, description COLLATE "binary") AS k,
             COUNT(*) OVER (PARTITION BY stock_code) AS v, SUM(n) OVER (PARTITION BY stock_code) AS t FROM c)
SELECT stock_code, CAST(v AS BIGINT) AS variants, description AS main_description, CAST(n AS DOUBLE) / CAST(t AS DOUBLE) AS main_share
FROM r WHERE k = 1 AND v >= 2
