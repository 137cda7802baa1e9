-- Revenue per (first-purchase month, months since) with active customers and running total.
WITH l AS (
  SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month,
         round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3) AS s
  FROM invoice_lines WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
), c AS (SELECT CustomerID, min(month) AS cohort_month FROM l GROUP BY 1
), cells AS (
  SELECT cohort_month,
         CAST((year(month) * 12 + month(month)) - (year(cohort_month) * 12 + month(cohort_month)) AS INTEGER) AS month_offset,
         count(DISTINCT l.CustomerID) AS customers, coalesce(sum(s), 0) AS rev
  FROM l JOIN c USING (CustomerID) GROUP BY 1, 2
)
SELECT cohort_month, month_offset, customers, CAST(rev AS DOUBLE) AS revenue,
       CAST(sum(rev) OVER (PARTITION BY cohort_month ORDER BY month_offset) AS DOUBLE) AS cumulative_revenue
FROM cells
