SELECT db_name, parent_table, parent_column, ref_table, ref_column, 'declared' AS kind FROM ${declared_fks}
UNION
SELECT *, 'inferred' FROM ${infer_relationships}
