-- Each product's net units per country, the product's total and the country's share of it.
WITH pc AS (
  SELECT StockCode, Country, CAST(sum(Quantity) AS BIGINT) AS total_per_country
  FROM invoice_lines GROUP BY StockCode, Country
), p AS (
  SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS total_per_products
  FROM invoice_lines GROUP BY StockCode
), j AS (
  SELECT pc.StockCode, pc.Country, pc.total_per_country, p.total_per_products,
         CAST(pc.total_per_country AS HUGEINT) * 1000 AS m, CAST(p.total_per_products AS HUGEINT) AS d
  FROM pc LEFT JOIN p ON pc.StockCode = p.StockCode
)
SELECT StockCode, Country, total_per_country, total_per_products,
       CAST(sign(m) * sign(d) * ((2 * abs(m) + abs(d)) // (2 * abs(nullif(d, 0)))) AS DOUBLE) / 1000 AS country_part
FROM j
ORDER BY Country ASC NULLS FIRST, country_part ASC NULLS FIRST, StockCode ASC NULLS FIRST
