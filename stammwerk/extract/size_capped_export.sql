SELECT schema_name, table_name, size_mb,
       CASE WHEN size_mb > 1000 THEN 'skipped' WHEN d.row_count IS NULL THEN 'failed' ELSE 'copied' END AS status,
       if(size_mb > 1000, NULL, d.row_count) AS row_count
FROM ${table_sizes} LEFT JOIN ${delivered_tables} d USING (schema_name, table_name)
WHERE db_name = 'ERP_STAMM'
