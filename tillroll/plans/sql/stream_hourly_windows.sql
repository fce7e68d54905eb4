-- Rounded sale revenue and lines per whole hour of the invoice time.
SELECT date_trunc('hour', invoice_ts) AS window_start, date_trunc('hour', invoice_ts) + INTERVAL 1 HOUR AS window_end,
       CAST(ROUND(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price), 2) AS DECIMAL(38,2)) AS total_revenue, CAST(COUNT(*) AS BIGINT) AS lines
FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND invoice_ts IS NOT NULL GROUP BY 1, 2
