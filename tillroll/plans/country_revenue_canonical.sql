-- Revenue, lines and invoices per canonical country spelling (most used spelling of its group).
WITH r AS (
  SELECT Country, lower(upper(trim(Country))) AS g, count(*) AS n FROM invoice_lines WHERE Country IS NOT NULL GROUP BY 1
), c AS (
  SELECT Country, first(Country ORDER BY n DESC, Country ASC) OVER (PARTITION BY g) AS canonical FROM r
)
SELECT c.canonical AS Country,
       CAST(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)) AS DOUBLE) AS revenue,
       count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices
FROM invoice_lines l LEFT JOIN c ON l.Country = c.Country
GROUP BY 1
