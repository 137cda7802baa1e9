-- First and last invoice time and line count of each (customer, country) pair.
SELECT CustomerID, Country, min(InvoiceDate) AS first_seen, max(InvoiceDate) AS last_seen, count(*) AS lines
FROM invoice_lines WHERE CustomerID IS NOT NULL AND Country IS NOT NULL
GROUP BY 1, 2
