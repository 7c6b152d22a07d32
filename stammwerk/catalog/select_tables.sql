SELECT db_name, schema_name, table_name, contains(lower(table_name), 'khk') AS in_khk, in_entities, reason
FROM ${selection_reasons}
