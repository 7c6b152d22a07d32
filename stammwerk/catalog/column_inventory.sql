SELECT db_name, schema_name, table_name, column_id, ordinal_position AS pos, column_name, data_type, max_len,
       is_nullable
FROM cat_tables JOIN cat_columns USING (object_id)
WHERE db_name NOT IN ('master', 'tempdb', 'model', 'msdb')
