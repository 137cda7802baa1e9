-- Units and money totals of the reports, each compared with the others of its measure.
WITH inv AS (
  SELECT InvoiceNo, sum(Quantity) AS units, round(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)), 3) AS total FROM invoice_lines GROUP BY 1
), prod AS (SELECT StockCode, sum(Quantity) AS units FROM invoice_lines GROUP BY 1
), pc AS (SELECT StockCode, Country, sum(Quantity) AS units FROM invoice_lines GROUP BY 1, 2
), cust AS (SELECT CustomerID, round(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)), 3) AS total FROM invoice_lines GROUP BY 1
), v AS (
  SELECT 'units' AS measure, 'invoice_summary' AS report, CAST(sum(units) AS DECIMAL(38,3)) AS v FROM inv
  UNION ALL SELECT 'units', 'product_units_ranking', sum(units) FROM prod
  UNION ALL SELECT 'units', 'product_country_share', sum(units) FROM pc
  UNION ALL SELECT 'money', 'invoice_summary', sum(total) FROM inv
  UNION ALL SELECT 'money', 'customer_spend_ranking', sum(total) FROM cust
  UNION ALL SELECT 'money', 'invoice_price_ratio', sum(total) FROM inv
)
SELECT measure, report, CAST(v AS DOUBLE) AS value,
       CASE WHEN count(v) OVER (PARTITION BY measure) = 0 THEN true
            ELSE count(v) OVER (PARTITION BY measure) = count(*) OVER (PARTITION BY measure)
                 AND min(v) OVER (PARTITION BY measure) = max(v) OVER (PARTITION BY measure) END AS agrees
FROM v
