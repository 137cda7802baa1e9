-- Per invoice: distinct customers and dates (sorted), net units and total value.
SELECT InvoiceNo,
       coalesce(list_sort(list(DISTINCT CustomerID) FILTER (WHERE CustomerID IS NOT NULL)), []) AS customer_id_list,
       CAST(sum(Quantity) AS BIGINT) AS nb_elements,
       CAST(round(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)), 3) AS DOUBLE) AS total,
       coalesce(list_sort(list(DISTINCT InvoiceDate) FILTER (WHERE InvoiceDate IS NOT NULL)), []) AS invoice_date_list
FROM invoice_lines
GROUP BY InvoiceNo
