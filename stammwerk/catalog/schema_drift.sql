WITH dbo AS (SELECT object_id, db_name, lower(table_name) AS table_name FROM cat_tables WHERE schema_name = 'dbo'),
defined AS (
    SELECT db_name, table_name, lower(column_name) AS column_name,
           lower(data_type) || coalesce('(' || max_len || ')', '') AS definition
    FROM dbo JOIN cat_columns USING (object_id)
),
usual AS (
    SELECT table_name, column_name, definition AS usual_definition, count(DISTINCT db_name) AS usual_dbs
    FROM defined
    GROUP BY table_name, column_name, definition
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY usual_dbs DESC, definition) = 1
),
per_column AS (
    SELECT table_name, column_name, count(DISTINCT db_name) AS column_dbs, count(DISTINCT definition) AS definitions
    FROM defined
    GROUP BY ALL
),
per_table AS (SELECT table_name, count(DISTINCT db_name) AS table_dbs FROM dbo GROUP BY ALL)
SELECT table_name, column_name, table_dbs, column_dbs, definitions, usual_definition, usual_dbs
FROM per_column JOIN usual USING (table_name, column_name) JOIN per_table USING (table_name)
WHERE column_dbs < table_dbs OR definitions > 1
