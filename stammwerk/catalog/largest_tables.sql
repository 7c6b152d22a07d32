SELECT db_name,
       (row_number() OVER (PARTITION BY db_name ORDER BY size_mb DESC, schema_name, table_name))::INT AS size_rank,
       schema_name, table_name, row_count, size_mb
FROM ${table_sizes}
QUALIFY size_rank <= 40
