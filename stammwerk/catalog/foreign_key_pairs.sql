-- The foreign-key column pairs whose tables and columns are all in the catalog.
WITH named AS (SELECT * FROM cat_tables JOIN cat_columns USING (object_id))
SELECT f.*, p.db_name, r.db_name AS ref_db_name,
       p.schema_name AS parent_schema, p.table_name AS parent_table, p.column_name AS parent_column,
       r.schema_name AS ref_schema, r.table_name AS ref_table, r.column_name AS ref_column
FROM cat_fk_columns f
JOIN named p ON (p.object_id, p.column_id) = (f.parent_object_id, f.parent_column_id)
JOIN named r ON (r.object_id, r.column_id) = (f.ref_object_id, f.ref_column_id)
