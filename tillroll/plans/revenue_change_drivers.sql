-- Change of revenue from month to month by volume, price, new and lost products.
WITH monthly AS (
    SELECT StockCode, date_trunc('month', InvoiceDate)::DATE AS month, sum(Quantity) AS u,
           sum(round(Quantity::DECIMAL(19,0) * UnitPrice::DECIMAL(18,7), 3)) AS r
    FROM invoice_lines
    WHERE StockCode IS NOT NULL AND InvoiceDate IS NOT NULL AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM monthly
),
pairs AS (
    SELECT m.month, coalesce(now.u, 0)::DOUBLE AS u, coalesce(now.r, 0)::DOUBLE AS r,
           coalesce(old.u, 0)::DOUBLE AS u0, coalesce(old.r, 0)::DOUBLE AS r0
    FROM months m CROSS JOIN (SELECT DISTINCT StockCode FROM monthly) p
    LEFT JOIN monthly now ON now.StockCode = p.StockCode AND now.month = m.month
    LEFT JOIN monthly old ON old.StockCode = p.StockCode AND old.month = m.month - INTERVAL 1 MONTH
)
SELECT month, sum(r) AS revenue, sum(r0) AS previous_revenue,
       coalesce(sum((u - u0) * r0 / u0) FILTER (u > 0 AND u0 > 0), 0) AS volume_effect,
       coalesce(sum(r - u * r0 / u0) FILTER (u > 0 AND u0 > 0), 0) AS price_effect,
       coalesce(sum(r - r0) FILTER (u0 <= 0), 0) AS new_effect,
       coalesce(sum(r - r0) FILTER (u0 > 0 AND u <= 0), 0) AS lost_effect
FROM pairs GROUP BY month
