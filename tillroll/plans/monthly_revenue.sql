-- Net revenue, units, distinct invoices and customers per calendar month.
SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month,
       CAST(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)) AS DOUBLE) AS revenue,
       CAST(sum(Quantity) AS BIGINT) AS units,
       count(DISTINCT InvoiceNo) AS invoices,
       count(DISTINCT CustomerID) AS customers
FROM invoice_lines WHERE InvoiceDate IS NOT NULL
GROUP BY 1
