-- Per invoice: total value, net units and total / units rounded half away from zero
-- (integer arithmetic on the total in thousandths, so the quotient is rounded once).
WITH t AS (
  SELECT InvoiceNo,
         round(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)), 3) AS total,
         CAST(sum(Quantity) AS BIGINT) AS units
  FROM invoice_lines
  GROUP BY InvoiceNo
), m AS (
  SELECT *, CAST(total * 1000 AS HUGEINT) AS mt FROM t
)
SELECT InvoiceNo,
       CAST(total AS DOUBLE) AS total_per_invoice,
       units AS nb_elem_per_invoice,
       CAST(sign(mt) * sign(units) * ((2 * abs(mt) + abs(units)) // (2 * abs(nullif(units, 0)))) AS DOUBLE) / 1000
         AS price_quantity_ratio
FROM m
