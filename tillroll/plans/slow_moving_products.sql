-- Products whose last sale is more than 90 days before the latest invoice time.
WITH a AS (SELECT max(InvoiceDate) AS as_of FROM invoice_lines), s AS (
  SELECT StockCode, max(InvoiceDate) AS last_sale FROM invoice_lines
  WHERE StockCode IS NOT NULL AND InvoiceDate IS NOT NULL AND Quantity > 0 GROUP BY 1
)
SELECT StockCode, last_sale, CAST(floor(date_diff('microsecond', last_sale, as_of) / 86400000000) AS INTEGER) AS days_since
FROM s, a WHERE date_diff('microsecond', last_sale, as_of) > 90 * 86400000000
