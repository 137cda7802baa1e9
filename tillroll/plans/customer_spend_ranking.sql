-- Every customer (anonymous lines as one null customer) by money spent, most first.
SELECT CustomerID,
       CAST(round(sum(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3)), 3) AS DOUBLE)
         AS total_spent_per_customer
FROM invoice_lines
GROUP BY CustomerID
ORDER BY total_spent_per_customer DESC NULLS LAST, CustomerID ASC NULLS FIRST
