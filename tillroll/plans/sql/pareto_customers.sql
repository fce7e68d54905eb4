-- Cumulative share of known-customer spend, biggest customers first.
WITH c AS (SELECT customer_id, CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS DECIMAL(38,2)) AS total_spend FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND customer_id IS NOT NULL GROUP BY 1)
SELECT customer_id, total_spend,
       CAST(ROW_NUMBER() OVER (ORDER BY total_spend DESC, customer_id) AS BIGINT) AS position,
       CAST(SUM(total_spend) OVER (ORDER BY total_spend DESC, customer_id ROWS UNBOUNDED PRECEDING) AS DOUBLE)
         / CAST(SUM(total_spend) OVER () AS DOUBLE) AS cumulative_share
FROM c
