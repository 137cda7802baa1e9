-- The ten products with most net units, ties at the cut included.
WITH u AS (
  SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS units FROM invoice_lines
  WHERE StockCode IS NOT NULL GROUP BY 1 HAVING units IS NOT NULL
), r AS (SELECT *, rank() OVER (ORDER BY units DESC) AS rank FROM u)
SELECT StockCode, units, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
