WITH outcomes AS ${entity_extract}, links AS (SELECT * FROM ${relationship_catalog} WHERE db_name = 'ERP_STAMM')
SELECT 'tables_exported' AS item, count(*) AS amount FROM outcomes WHERE status = 'exported'
UNION ALL SELECT 'tables_failed', count(*) FROM outcomes WHERE status = 'failed'
UNION ALL SELECT 'declared', count(*) FROM links WHERE kind = 'declared'
UNION ALL SELECT 'inferred', count(*) FROM links WHERE kind = 'inferred'
UNION ALL SELECT 'join_columns', count(*) FROM ${join_columns}
