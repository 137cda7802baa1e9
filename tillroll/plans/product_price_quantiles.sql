-- Nearest-rank quartiles of each product's line prices.
WITH g AS (
  SELECT StockCode, count(*) AS n, list_sort(list(UnitPrice)) AS p FROM invoice_lines
  WHERE StockCode IS NOT NULL AND UnitPrice IS NOT NULL GROUP BY 1
)
SELECT StockCode, n AS prices,
       p[CAST(ceil(0.25 * n) AS BIGINT)] AS p25, p[CAST(ceil(0.5 * n) AS BIGINT)] AS p50, p[CAST(ceil(0.75 * n) AS BIGINT)] AS p75
FROM g
