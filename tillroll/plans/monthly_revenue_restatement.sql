-- Each month's revenue by the month its lines landed, and as known by then.
WITH landed AS (
  SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, CAST(date_trunc('month', loaded_at) AS DATE) AS landed_month,
         count(*) AS lines,
         coalesce(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)), 0) AS landed
  FROM invoice_lines WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2)
SELECT month, landed_month, lines, CAST(landed AS DOUBLE) AS landed_revenue,
       CAST(sum(landed) OVER (PARTITION BY month ORDER BY landed_month) AS DOUBLE) AS known_revenue
FROM landed
