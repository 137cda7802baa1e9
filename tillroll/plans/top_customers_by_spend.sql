-- The ten customers with the highest spend, ties at the cut included.
WITH s AS (
  SELECT CustomerID, round(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)), 3) AS spend FROM invoice_lines
  WHERE CustomerID IS NOT NULL GROUP BY 1 HAVING spend IS NOT NULL
), r AS (SELECT *, rank() OVER (ORDER BY spend DESC) AS rank FROM s)
SELECT CustomerID, CAST(spend AS DOUBLE) AS spend, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
