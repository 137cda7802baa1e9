-- Monthly revenue of customers in their first month, of returning customers and of anonymous lines.
WITH l AS (
  SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3) AS s
  FROM invoice_lines WHERE InvoiceDate IS NOT NULL
), f AS (
  SELECT CustomerID, min(month) AS first_month FROM l WHERE CustomerID IS NOT NULL GROUP BY 1
)
SELECT month,
       CAST(coalesce(sum(s) FILTER (WHERE l.CustomerID IS NOT NULL AND month = first_month), 0) AS DOUBLE) AS new_revenue,
       CAST(coalesce(sum(s) FILTER (WHERE l.CustomerID IS NOT NULL AND month > first_month), 0) AS DOUBLE) AS returning_revenue,
       CAST(coalesce(sum(s) FILTER (WHERE l.CustomerID IS NULL), 0) AS DOUBLE) AS anonymous_revenue
FROM l LEFT JOIN f ON l.CustomerID = f.CustomerID
GROUP BY month
