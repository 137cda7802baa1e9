-- The ten products with most net units in each country, ties at the cut included.
WITH u AS (
  SELECT Country, StockCode, CAST(sum(Quantity) AS BIGINT) AS units FROM invoice_lines
  WHERE StockCode IS NOT NULL AND Country IS NOT NULL GROUP BY 1, 2 HAVING units IS NOT NULL
), r AS (SELECT *, rank() OVER (PARTITION BY Country ORDER BY units DESC) AS rank FROM u)
SELECT Country, StockCode, units, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
