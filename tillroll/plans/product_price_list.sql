-- The distinct (product, unit price) pairs, highest price first.
SELECT DISTINCT StockCode, UnitPrice
FROM invoice_lines
ORDER BY UnitPrice DESC NULLS LAST, StockCode ASC NULLS FIRST
