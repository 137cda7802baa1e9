-- Monthly sales per category of the catalogue entry valid at the time.
WITH lines AS (
    SELECT *, row_number() OVER () AS line FROM invoice_lines WHERE InvoiceDate IS NOT NULL
),
valid AS (
    SELECT l.line, c.Category, c.ListPrice FROM lines l
    JOIN product_catalog c ON c.StockCode = l.StockCode AND c.valid_from <= l.InvoiceDate
    QUALIFY row_number() OVER (PARTITION BY l.line ORDER BY c.valid_from DESC, c.catalog_id DESC) = 1
),
priced AS (
    SELECT date_trunc('month', InvoiceDate)::DATE AS month, Category, Quantity,
           round(Quantity::DECIMAL(19,0) * UnitPrice::DECIMAL(18,7), 3) AS revenue,
           round(Quantity::DECIMAL(19,0) * ListPrice::DECIMAL(18,7), 3) AS list_value
    FROM lines LEFT JOIN valid USING (line)
),
totals AS (
    SELECT month, Category, count(*) AS lines, coalesce(sum(Quantity), 0)::BIGINT AS units,
           coalesce(sum(revenue), 0)::DOUBLE AS revenue,
           coalesce(sum(revenue) FILTER (list_value IS NOT NULL), 0)::DOUBLE AS listed_revenue,
           coalesce(sum(list_value) FILTER (revenue IS NOT NULL), 0)::DOUBLE AS list_value
    FROM priced GROUP BY month, Category
)
SELECT *, 1 - listed_revenue / nullif(list_value, 0) AS discount FROM totals
