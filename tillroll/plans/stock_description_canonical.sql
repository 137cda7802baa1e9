-- Per product: most frequent normalized description (ties to the smallest), lines and raw variants.
WITH n AS (
  SELECT StockCode, Description, nullif(upper(trim(regexp_replace(Description, '\s+', ' ', 'g'))), '') AS d
  FROM invoice_lines WHERE StockCode IS NOT NULL
), c AS (
  SELECT StockCode, d, count(*) AS k FROM n WHERE d IS NOT NULL GROUP BY 1, 2
), best AS (
  SELECT StockCode, d FROM (
    SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY k DESC, d ASC) AS r FROM c) WHERE r = 1
), t AS (
  SELECT StockCode, count(*) AS lines, count(DISTINCT Description) AS variants FROM n GROUP BY 1
)
SELECT t.StockCode, best.d AS description, t.lines, t.variants FROM t LEFT JOIN best USING (StockCode)
