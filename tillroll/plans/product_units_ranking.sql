-- Every product by net units sold, most first.
SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS nb_products
FROM invoice_lines
GROUP BY StockCode
ORDER BY nb_products DESC NULLS LAST, StockCode ASC NULLS FIRST
