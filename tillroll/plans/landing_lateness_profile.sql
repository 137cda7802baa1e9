-- Per landing day: lines, lines landed over 24 hours late and the largest lateness in hours.
SELECT CAST(loaded_at AS DATE) AS landing_date, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('microsecond', InvoiceDate, loaded_at) > 86400000000) AS late_lines,
       max(date_diff('microsecond', InvoiceDate, loaded_at)) / 3600000000.0 AS max_lateness_hours
FROM invoice_lines GROUP BY 1
