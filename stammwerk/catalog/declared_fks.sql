SELECT constraint_id, ord, db_name, fk_name, parent_schema, parent_table, parent_column, ref_schema, ref_table,
       ref_column
FROM ${foreign_key_pairs}
