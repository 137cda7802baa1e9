-- Cancellations take units off the latest purchases before them: the open
-- units are a running sum with a floor at zero, and what remains of a
-- purchase is what later levels never go below.
WITH events AS (
    SELECT CustomerID, StockCode, InvoiceDate,
           CASE WHEN InvoiceNo NOT LIKE 'C%' THEN InvoiceNo END AS InvoiceNo,
           sum(Quantity)::BIGINT AS units
    FROM invoice_lines
    WHERE CustomerID IS NOT NULL AND StockCode IS NOT NULL AND InvoiceDate IS NOT NULL
      AND ((regexp_matches(InvoiceNo, '^[0-9]') AND Quantity > 0) OR (InvoiceNo LIKE 'C%' AND Quantity < 0))
    GROUP BY ALL
),
summed AS (
    SELECT *, sum(units) OVER so_far AS total
    FROM events
    WINDOW so_far AS (PARTITION BY CustomerID, StockCode ORDER BY InvoiceDate, InvoiceNo DESC NULLS LAST)
),
levels AS (
    SELECT *, total - least(0, min(total) OVER so_far) AS level
    FROM summed
    WINDOW so_far AS (PARTITION BY CustomerID, StockCode ORDER BY InvoiceDate, InvoiceNo DESC NULLS LAST)
),
left_open AS (
    SELECT *, greatest(0, least(units, min(level) OVER later - (level - units)))::BIGINT AS kept_units
    FROM levels
    WINDOW later AS (
        PARTITION BY CustomerID, StockCode ORDER BY InvoiceDate, InvoiceNo DESC NULLS LAST
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
)
SELECT CustomerID, StockCode, InvoiceNo, InvoiceDate,
       units AS sold_units, units - kept_units AS cancelled_units, kept_units
FROM left_open
WHERE InvoiceNo IS NOT NULL
