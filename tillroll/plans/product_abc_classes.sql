-- Products by the share of revenue made with products that earn strictly more.
WITH earned AS (
    SELECT StockCode,
           coalesce(sum(round(Quantity::DECIMAL(19,0) * UnitPrice::DECIMAL(18,7), 3)), 0)::DECIMAL(38,3) AS revenue
    FROM invoice_lines WHERE StockCode IS NOT NULL GROUP BY StockCode
),
shares AS (
    SELECT StockCode, revenue::DOUBLE AS revenue,
           CASE WHEN revenue > 0 THEN
               coalesce((SELECT sum(revenue) FROM earned AS more WHERE more.revenue > earned.revenue), 0)::DOUBLE
               / (SELECT sum(revenue) FROM earned WHERE revenue > 0)::DOUBLE
           END AS share_before
    FROM earned
)
SELECT *, CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM shares
