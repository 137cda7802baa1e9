-- Distinct landed rows that occur more than once, with their counts.
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, loaded_at,
       count(*) AS occurrences
FROM invoice_lines
GROUP BY ALL HAVING count(*) >= 2
