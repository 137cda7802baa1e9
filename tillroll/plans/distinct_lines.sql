-- Each distinct landed row once.
SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, loaded_at
FROM invoice_lines
