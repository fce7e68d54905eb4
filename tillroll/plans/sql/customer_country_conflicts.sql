-- Known customers under several country texts, with the most frequent one.
WITH c AS (SELECT customer_id, country, COUNT(*) AS n FROM invoice_lines
           WHERE customer_id IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY n DESC, country COLLATE "binary") AS k,
             COUNT(*) OVER (PARTITION BY customer_id) AS v FROM c)
SELECT customer_id, CAST(v AS BIGINT) AS countries, country AS main_country FROM r WHERE k = 1 AND v >= 2
