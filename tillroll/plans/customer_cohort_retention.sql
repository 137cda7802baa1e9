-- Active customers per (first-purchase month, months later), with cohort size and retention.
WITH cm AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month
  FROM invoice_lines WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL
), c AS (
  SELECT CustomerID, min(month) AS cohort_month FROM cm GROUP BY CustomerID
), sz AS (
  SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month
), cells AS (
  SELECT c.cohort_month,
         CAST((year(cm.month) * 12 + month(cm.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS month_offset,
         count(*) AS active_customers
  FROM cm JOIN c USING (CustomerID) GROUP BY 1, 2
)
SELECT cells.cohort_month, month_offset, cohort_size, active_customers,
       CAST((2 * CAST(active_customers AS HUGEINT) * 10000 + cohort_size) // (2 * cohort_size) AS DOUBLE) / 10000 AS retention
FROM cells JOIN sz USING (cohort_month)
