-- Number of invoices per invoice size in lines.
SELECT lines_per_invoice, count(*) AS invoices
FROM (SELECT InvoiceNo, count(*) AS lines_per_invoice FROM invoice_lines GROUP BY InvoiceNo)
GROUP BY lines_per_invoice
