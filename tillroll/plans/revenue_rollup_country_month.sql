-- Revenue by (country, month), by country, and in total.
WITH l AS (
  SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3) AS s
  FROM invoice_lines WHERE InvoiceDate IS NOT NULL
)
SELECT 'country_month' AS level, Country, month, CAST(sum(s) AS DOUBLE) AS revenue FROM l GROUP BY Country, month
UNION ALL
SELECT 'country', Country, NULL, CAST(sum(s) AS DOUBLE) FROM l GROUP BY Country
UNION ALL
SELECT 'all', NULL, NULL, CAST(sum(s) AS DOUBLE) FROM l
