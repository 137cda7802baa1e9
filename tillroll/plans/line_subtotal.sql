-- Every landed line with its subtotal: quantity x unit price to 3 decimals, on exact decimals.
SELECT *,
       CAST(round(CAST(Quantity AS DECIMAL(19,0)) * CAST(UnitPrice AS DECIMAL(18,7)), 3) AS DOUBLE) AS subtotal
FROM invoice_lines
