-- The user tables that have storage statistics.
SELECT object_id, db_name, schema_name, table_name,
       coalesce(sum(row_count) FILTER (index_id IN (0, 1)), 0)::BIGINT AS row_count,
       regexp_matches(lower(table_name), 'artikel|stueck|stück|warengr|preis|nummer|lager') AS relevant
FROM cat_tables JOIN cat_partitions USING (object_id)
WHERE db_name NOT IN ('master', 'tempdb', 'model', 'msdb')
GROUP BY object_id, db_name, schema_name, table_name
