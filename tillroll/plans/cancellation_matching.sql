-- Every cancellation line with the latest purchase of the same customer and product
-- at or before it (ties to the smallest invoice number), found by brute force.
WITH c AS (
  SELECT row_number() OVER () AS rid, InvoiceNo, StockCode, CustomerID, InvoiceDate, Quantity
  FROM invoice_lines
  WHERE starts_with(InvoiceNo, 'C') AND CustomerID IS NOT NULL AND StockCode IS NOT NULL AND InvoiceDate IS NOT NULL
), p AS (
  SELECT InvoiceNo, StockCode, CustomerID, InvoiceDate FROM invoice_lines
  WHERE regexp_matches(InvoiceNo, '^[0-9]') AND Quantity > 0
    AND CustomerID IS NOT NULL AND StockCode IS NOT NULL AND InvoiceDate IS NOT NULL
), m AS (
  SELECT c.*, p.InvoiceNo AS matched_invoice, p.InvoiceDate AS matched_date,
         row_number() OVER (PARTITION BY c.rid ORDER BY p.InvoiceDate DESC NULLS LAST, p.InvoiceNo ASC) AS k
  FROM c LEFT JOIN p ON c.CustomerID = p.CustomerID AND c.StockCode = p.StockCode AND p.InvoiceDate <= c.InvoiceDate
)
SELECT InvoiceNo, StockCode, CustomerID, InvoiceDate, Quantity, matched_invoice, matched_date FROM m WHERE k = 1
