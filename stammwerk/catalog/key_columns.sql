SELECT db_name, schema_name, table_name, column_name, bool_or(is_primary_key)::INT AS is_pk
FROM cat_index_columns JOIN cat_tables USING (object_id) JOIN cat_columns USING (object_id, column_id)
WHERE is_primary_key OR is_unique
GROUP BY ALL
