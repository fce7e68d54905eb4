-- Periods of one country per known customer, from the country on most lines at each time.
WITH c AS (SELECT customer_id, invoice_ts, UPPER(TRIM(country)) AS country, COUNT(*) AS n FROM invoice_lines
           WHERE customer_id IS NOT NULL AND invoice_ts IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id, invoice_ts ORDER BY n DESC, country COLLATE "binary") AS k FROM c),
p AS (SELECT *, LAG(country) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS before FROM r WHERE k = 1)
SELECT customer_id, invoice_ts AS valid_from,
       LEAD(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS valid_to, country
FROM p WHERE before IS DISTINCT FROM country
