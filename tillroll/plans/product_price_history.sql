-- Per known (product, price): first and last invoice time, lines and net units.
SELECT StockCode, UnitPrice, min(InvoiceDate) AS first_sold, max(InvoiceDate) AS last_sold,
       count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units
FROM invoice_lines WHERE StockCode IS NOT NULL AND UnitPrice IS NOT NULL
GROUP BY 1, 2
