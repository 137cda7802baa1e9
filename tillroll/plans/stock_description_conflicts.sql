-- Products with two or more distinct normalized descriptions.
WITH n AS (
  SELECT DISTINCT StockCode, nullif(upper(trim(regexp_replace(Description, '\s+', ' ', 'g'))), '') AS d
  FROM invoice_lines WHERE StockCode IS NOT NULL AND Description IS NOT NULL
)
SELECT StockCode, list_sort(list(d)) AS descriptions FROM n WHERE d IS NOT NULL
GROUP BY StockCode HAVING count(*) >= 2
