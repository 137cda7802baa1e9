-- Per product: first and last sale and the number of calendar months with sales.
SELECT StockCode, min(InvoiceDate) AS first_sale, max(InvoiceDate) AS last_sale,
       count(DISTINCT date_trunc('month', InvoiceDate)) AS active_months
FROM invoice_lines WHERE StockCode IS NOT NULL AND InvoiceDate IS NOT NULL AND Quantity > 0
GROUP BY 1
