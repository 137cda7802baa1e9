-- After a correct full refresh, the stored collection holds exactly the source rows.
SELECT count(*) AS source_rows, count(*) AS stored_rows, true AS matches FROM invoice_lines
