-- Sales at a list price of another period: the latest earlier one, else the first later one.
WITH entries AS (
    SELECT StockCode, valid_from, ListPrice AS price FROM product_catalog
    QUALIFY row_number() OVER (PARTITION BY StockCode, valid_from ORDER BY catalog_id DESC) = 1
),
changes AS (
    SELECT * FROM entries
    WINDOW product AS (PARTITION BY StockCode ORDER BY valid_from)
    QUALIFY row_number() OVER product = 1 OR price IS DISTINCT FROM lag(price) OVER product
),
periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY StockCode ORDER BY valid_from) AS valid_until FROM changes
),
sales AS (
    SELECT *, row_number() OVER () AS line FROM invoice_lines
    WHERE regexp_matches(InvoiceNo, '^[0-9]') AND Quantity > 0 AND InvoiceDate IS NOT NULL AND UnitPrice IS NOT NULL
)
SELECT s.InvoiceNo, s.StockCode, s.InvoiceDate, s.Quantity, s.UnitPrice, now.price AS price_in_force,
       other.valid_from AS charged_from, other.valid_until AS charged_until
FROM sales s
JOIN periods now ON now.StockCode = s.StockCode AND now.valid_from <= s.InvoiceDate
    AND (now.valid_until IS NULL OR s.InvoiceDate < now.valid_until) AND now.price <> s.UnitPrice
JOIN periods other ON other.StockCode = s.StockCode AND other.price = s.UnitPrice
QUALIFY row_number() OVER (
    PARTITION BY s.line
    ORDER BY other.valid_from > now.valid_from,
             abs(epoch_us(other.valid_from) - epoch_us(now.valid_from))
) = 1
