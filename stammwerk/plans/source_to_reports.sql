WITH inventory AS ${inventoried_tables}, attached AS MATERIALIZED ${attach_constraints}
SELECT 'discover' AS stage, 'databases' AS item, count(DISTINCT db_name) AS amount
FROM cat_tables
WHERE db_name NOT IN ('master', 'tempdb', 'model', 'msdb')
UNION ALL SELECT 'discover', 'tables', count(*) FROM inventory
UNION ALL SELECT 'discover', 'relevant_tables', count(*) FROM inventory WHERE relevant
UNION ALL SELECT 'extract', item, amount FROM ${export_counts}
UNION ALL SELECT 'constraints', 'constraints', count(*) FROM attached
UNION ALL SELECT 'constraints', 'child_tables', count(DISTINCT parent_table) FROM attached
UNION ALL SELECT 'constraints', 'ref_tables', count(DISTINCT ref_table) FROM attached
UNION ALL SELECT 'constraints', 'column_pairs', coalesce(sum(pair_count), 0)::BIGINT FROM attached
UNION ALL SELECT 'reports', report, row_count FROM ${report_bundle}
