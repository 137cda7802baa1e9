-- Days more than 3 population standard deviations from the mean of the 28 days before.
WITH d AS (
  SELECT CAST(InvoiceDate AS DATE) AS day, sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)) AS rev
  FROM invoice_lines WHERE InvoiceDate IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(g AS DATE) AS day
  FROM (SELECT min(day) lo, max(day) hi FROM d), generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) t(g)
), f AS (
  SELECT cal.day, CAST(coalesce(d.rev, 0) AS DOUBLE) AS rev FROM cal LEFT JOIN d ON cal.day = d.day
), s AS (
  SELECT a.day, a.rev, count(b.rev) AS k, avg(b.rev) AS m, stddev_pop(b.rev) AS sd
  FROM f a JOIN f b ON b.day BETWEEN a.day - 28 AND a.day - 1
  GROUP BY a.day, a.rev
)
SELECT day, rev AS revenue, m AS trailing_mean, sd AS trailing_sd
FROM s WHERE k = 28 AND abs(rev - m) > 3 * sd
