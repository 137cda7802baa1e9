-- Daily revenue over the full calendar range and its trailing 7-day sum.
WITH d AS (
  SELECT CAST(InvoiceDate AS DATE) AS day, sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)) AS rev
  FROM invoice_lines WHERE InvoiceDate IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(g AS DATE) AS day
  FROM (SELECT min(day) lo, max(day) hi FROM d), generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(g)
), full_days AS (
  SELECT cal.day, coalesce(d.rev, 0) AS rev FROM cal LEFT JOIN d ON cal.day = d.day
)
SELECT a.day, CAST(a.rev AS DOUBLE) AS revenue, CAST(sum(b.rev) AS DOUBLE) AS revenue_7d
FROM full_days a JOIN full_days b ON b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day, a.rev
