-- Kaplan-Meier estimate of the time to a customer's second purchase day.
WITH bought AS (
    SELECT DISTINCT CustomerID, InvoiceDate::DATE AS day FROM invoice_lines
    WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL AND InvoiceNo NOT LIKE 'C%'
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY day) AS n FROM bought
),
customers AS (
    SELECT CustomerID, min(day) AS first_day, min(day) FILTER (n = 2) AS second_day FROM numbered GROUP BY CustomerID
),
waits AS (
    SELECT (coalesce(second_day, (SELECT max(day) FROM bought)) - first_day)::INTEGER AS days, second_day IS NOT NULL AS returned
    FROM customers
),
risks AS (
    SELECT d.days, (SELECT count(*) FROM waits w WHERE w.days >= d.days) AS at_risk, d.returned
    FROM (SELECT days, count(*) AS returned FROM waits WHERE returned GROUP BY days) d
)
SELECT days, at_risk, returned,
       1 - (SELECT product(1 - r.returned / r.at_risk) FROM risks r WHERE r.days <= risks.days) AS returned_share
FROM risks
