SELECT db_name, schema_name, table_name, row_count FROM ${inventoried_tables}
