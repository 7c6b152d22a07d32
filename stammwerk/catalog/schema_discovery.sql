SELECT db_name, schema_name, table_name, row_count, relevant,
       (SELECT count(*) FROM cat_columns c WHERE c.object_id = t.object_id AND t.relevant) AS layout_columns
FROM ${inventoried_tables} t
