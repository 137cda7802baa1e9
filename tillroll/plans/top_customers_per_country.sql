-- The five highest-spending customers of each country, ties at the cut included.
WITH s AS (
  SELECT Country, CustomerID, round(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)), 3) AS spend FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND Country IS NOT NULL GROUP BY 1, 2 HAVING spend IS NOT NULL
), r AS (SELECT *, rank() OVER (PARTITION BY Country ORDER BY spend DESC) AS rank FROM s)
SELECT Country, CustomerID, CAST(spend AS DOUBLE) AS spend, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
