-- Value decile of every invoice with a total: 1 + floor(10 * smaller / N).
WITH t AS (
  SELECT InvoiceNo, round(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)), 3) AS total FROM invoice_lines GROUP BY InvoiceNo
), r AS (
  SELECT InvoiceNo, total, rank() OVER (ORDER BY total) - 1 AS s, count(*) OVER () AS n
  FROM t WHERE total IS NOT NULL
)
SELECT InvoiceNo, CAST(total AS DOUBLE) AS total, CAST(1 + floor(10 * s / n) AS INTEGER) AS decile FROM r
