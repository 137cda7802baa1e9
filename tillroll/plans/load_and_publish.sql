-- Rows written per collection by one clean run: the raw lines and the six reports.
SELECT 'raw_load' AS report, 'lines' AS collection, count(*) AS rows FROM invoice_lines
UNION ALL SELECT 'invoice_summary', 'invoices', count(*) FROM (SELECT DISTINCT InvoiceNo FROM invoice_lines)
UNION ALL SELECT 'product_units_ranking', 'products_sold', count(*) FROM (SELECT DISTINCT StockCode FROM invoice_lines)
UNION ALL SELECT 'customer_spend_ranking', 'customer_expenses', count(*) FROM (SELECT DISTINCT CustomerID FROM invoice_lines)
UNION ALL SELECT 'invoice_price_ratio', 'ratio_price_quantity_invoice', count(*) FROM (SELECT DISTINCT InvoiceNo FROM invoice_lines)
UNION ALL SELECT 'product_country_share', 'distribution_product_country', count(*)
  FROM (SELECT DISTINCT StockCode, Country FROM invoice_lines)
UNION ALL SELECT 'product_price_list', 'distribution_prices', count(*) FROM (SELECT DISTINCT StockCode, UnitPrice FROM invoice_lines)
