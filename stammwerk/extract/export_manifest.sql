SELECT table_name, schema_name, row_count, column_name, data_type, max_len, is_nullable AS nullable
FROM ${exported_tables} JOIN cat_columns USING (object_id)
