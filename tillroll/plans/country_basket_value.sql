-- Per country: distinct invoices, revenue and revenue per invoice (rounded half away from zero).
WITH t AS (
  SELECT Country, count(DISTINCT InvoiceNo) AS invoices, sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)) AS rev
  FROM invoice_lines GROUP BY Country
), m AS (SELECT *, CAST(rev * 1000 AS HUGEINT) AS mt, CAST(invoices AS HUGEINT) AS d FROM t)
SELECT Country, invoices, CAST(rev AS DOUBLE) AS revenue,
       CAST(sign(mt) * sign(d) * ((2 * abs(mt) + abs(d)) // (2 * abs(nullif(d, 0)))) AS DOUBLE) / 1000 AS avg_invoice_value
FROM m
