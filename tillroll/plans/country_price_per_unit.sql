-- Per country: revenue, net units and revenue per unit (rounded half away from zero).
WITH t AS (
  SELECT Country, round(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)), 3) AS rev, CAST(sum(Quantity) AS BIGINT) AS units
  FROM invoice_lines GROUP BY Country
), m AS (SELECT *, CAST(rev * 1000 AS HUGEINT) AS mt, CAST(units AS HUGEINT) AS d FROM t)
SELECT Country, CAST(rev AS DOUBLE) AS revenue, units,
       CAST(sign(mt) * sign(d) * ((2 * abs(mt) + abs(d)) // (2 * abs(nullif(d, 0)))) AS DOUBLE) / 1000 AS price_per_unit
FROM m
