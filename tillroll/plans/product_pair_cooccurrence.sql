-- Pairs of products on at least 10 sale invoices together (brute-force self-join).
WITH b AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM invoice_lines
  WHERE regexp_matches(InvoiceNo, '^[0-9]') AND StockCode IS NOT NULL
)
SELECT x.StockCode AS stock_a, y.StockCode AS stock_b, count(*) AS invoices
FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode
GROUP BY 1, 2 HAVING count(*) >= 10
