-- Average fractional days between successive purchases of customers with two or more.
WITH p AS (
  SELECT CustomerID, InvoiceNo, min(InvoiceDate) AS ts
  FROM invoice_lines
  WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL AND NOT starts_with(InvoiceNo, 'C')
  GROUP BY 1, 2
)
SELECT CustomerID, count(*) AS purchases,
       date_diff('microsecond', min(ts), max(ts)) / 86400000000.0 / (count(*) - 1) AS avg_gap_days
FROM p GROUP BY CustomerID HAVING count(*) >= 2
