SELECT db_name, schema_name, table_name, column_id, ordinal_position AS pos, column_name, data_type, max_len,
       is_nullable
FROM ${inventoried_tables} JOIN cat_columns USING (object_id)
WHERE relevant
