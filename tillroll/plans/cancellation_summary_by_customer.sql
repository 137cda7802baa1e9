-- Per customer: cancelled invoices, units and value over cancellation invoices.
SELECT CustomerID, count(DISTINCT InvoiceNo) AS cancelled_invoices,
       CAST(-sum(Quantity) AS BIGINT) AS cancelled_units,
       CAST(-sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)) AS DOUBLE) AS cancelled_value
FROM invoice_lines WHERE starts_with(InvoiceNo, 'C')
GROUP BY CustomerID
