-- Rows, nulls and distinct non-null values of each landed column.
SELECT 'InvoiceNo' AS column_name, count(*) AS total_rows, count(*) - count(InvoiceNo) AS null_count, count(DISTINCT InvoiceNo) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'StockCode' AS column_name, count(*) AS total_rows, count(*) - count(StockCode) AS null_count, count(DISTINCT StockCode) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'Description' AS column_name, count(*) AS total_rows, count(*) - count(Description) AS null_count, count(DISTINCT Description) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'Quantity' AS column_name, count(*) AS total_rows, count(*) - count(Quantity) AS null_count, count(DISTINCT Quantity) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'InvoiceDate' AS column_name, count(*) AS total_rows, count(*) - count(InvoiceDate) AS null_count, count(DISTINCT InvoiceDate) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'UnitPrice' AS column_name, count(*) AS total_rows, count(*) - count(UnitPrice) AS null_count, count(DISTINCT UnitPrice) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'CustomerID' AS column_name, count(*) AS total_rows, count(*) - count(CustomerID) AS null_count, count(DISTINCT CustomerID) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'Country' AS column_name, count(*) AS total_rows, count(*) - count(Country) AS null_count, count(DISTINCT Country) AS distinct_count FROM invoice_lines
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) AS total_rows, count(*) - count(loaded_at) AS null_count, count(DISTINCT loaded_at) AS distinct_count FROM invoice_lines
