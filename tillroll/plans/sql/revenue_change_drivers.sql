-- Revenue change from 2022 to 2023 per stock code, split into a volume effect and a price effect.
WITH sums AS (
  SELECT stock_code,
         CAST(COALESCE(SUM(quantity) FILTER (YEAR(invoice_ts) = 2022), 0) AS BIGINT) AS u0,
         CAST(COALESCE(SUM(quantity) FILTER (YEAR(invoice_ts) = 2023), 0) AS BIGINT) AS u1,
         COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) FILTER (YEAR(invoice_ts) = 2022), 0) AS r0,
         COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) FILTER (YEAR(invoice_ts) = 2023), 0) AS r1
  FROM invoice_lines WHERE quantity > 0 AND unit_price > 0 AND YEAR(invoice_ts) IN (2022, 2023) GROUP BY ALL
), scaled AS (  -- ten-thousandths of a pound as whole numbers, so that the quotient is rounded once
  SELECT *, CAST(ROUND(r0, 2) AS DECIMAL(38,2)) AS revenue_2022, CAST(ROUND(r1, 2) AS DECIMAL(38,2)) AS revenue_2023,
         CAST(u1 - u0 AS HUGEINT) * CAST(r0 * 10000 AS HUGEINT) AS a, CAST(u0 AS HUGEINT) * 100 AS b FROM sums
), split AS (
  SELECT *, revenue_2023 - revenue_2022 AS change,
         CASE WHEN u0 = 0 THEN revenue_2023 - revenue_2022
              ELSE CAST(SIGN(a) * ((2 * ABS(a) + b) // (2 * b)) AS DECIMAL(38,2)) / 100 END AS volume FROM scaled
)
SELECT stock_code, u0 AS units_2022, u1 AS units_2023, revenue_2022, revenue_2023,
       CAST(change AS DECIMAL(38,2)) AS revenue_change, CAST(volume AS DECIMAL(38,2)) AS volume_effect,
       CAST(change - CAST(volume AS DECIMAL(38,2)) AS DECIMAL(38,2)) AS price_effect
FROM split
