SELECT s.schema_name, s.table_name, if(d.object_id IS NULL, 'failed', 'exported') AS status, row_count, column_count
FROM ${selection_reasons} s LEFT JOIN ${delivered_tables} d ON d.object_id = s.object_id
WHERE db_name = 'ERP_STAMM' AND in_entities
