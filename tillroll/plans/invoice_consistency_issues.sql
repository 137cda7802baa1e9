-- Invoices with two or more distinct customers, dates or countries.
SELECT InvoiceNo, count(DISTINCT CustomerID) AS customers, count(DISTINCT InvoiceDate) AS dates,
       count(DISTINCT Country) AS countries
FROM invoice_lines GROUP BY InvoiceNo
HAVING count(DISTINCT CustomerID) >= 2 OR count(DISTINCT InvoiceDate) >= 2 OR count(DISTINCT Country) >= 2
