-- Recency in days to the day after the last invoice day, distinct invoices and money per customer.
WITH ref AS (SELECT CAST(max(InvoiceDate) AS DATE) + 1 AS ref_day FROM invoice_lines)
SELECT CustomerID,
       CAST(date_diff('day', max(CAST(InvoiceDate AS DATE)), (SELECT ref_day FROM ref)) AS INTEGER) AS recency_days,
       count(DISTINCT InvoiceNo) AS frequency,
       CAST(round(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)), 3) AS DOUBLE) AS monetary
FROM invoice_lines WHERE CustomerID IS NOT NULL
GROUP BY CustomerID
