SELECT constraint_id, fk_name, parent_object_id, ref_object_id, db_name, parent_table, ref_table,
       string_agg(parent_column, ',' ORDER BY ord) AS parent_columns,
       string_agg(ref_column, ',' ORDER BY ord) AS ref_columns,
       count(*)::INT AS pair_count
FROM ${foreign_key_pairs}
GROUP BY ALL
