-- Per product: units sold, units returned and their ratio to 4 decimals (half away from zero).
WITH t AS (
  SELECT StockCode,
         CAST(coalesce(sum(Quantity) FILTER (WHERE Quantity > 0), 0) AS BIGINT) AS sold_units,
         CAST(coalesce(-sum(Quantity) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS returned_units
  FROM invoice_lines WHERE StockCode IS NOT NULL AND Quantity IS NOT NULL GROUP BY 1
)
SELECT StockCode, sold_units, returned_units,
       CAST((2 * CAST(returned_units AS HUGEINT) * 10000 + sold_units) // (2 * nullif(sold_units, 0)) AS DOUBLE) / 10000
         AS return_rate
FROM t
