-- Revenue and lines by ISO weekday (1 = Monday) and hour.
SELECT CAST(isodow(InvoiceDate) AS INTEGER) AS weekday, CAST(hour(InvoiceDate) AS INTEGER) AS hour,
       CAST(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)) AS DOUBLE) AS revenue, count(*) AS lines
FROM invoice_lines WHERE InvoiceDate IS NOT NULL
GROUP BY 1, 2
