WITH selected AS (SELECT * FROM ${selection_reasons} JOIN cat_columns USING (object_id) WHERE in_entities),
targets AS (
    SELECT * FROM selected SEMI JOIN ${key_columns} USING (db_name, schema_name, table_name, column_name)
    WHERE length(column_name) >= 4
      AND lower(column_name) NOT IN (
          'mandant', 'id', 'guid', 'nummer', 'pos', 'position', 'zeile', 'sdobjmemo', 'dispositionsart', 'aktiv',
          'gesperrt'
      )
)
SELECT DISTINCT s.db_name, s.table_name AS parent_table, s.column_name AS parent_column,
       t.table_name AS ref_table, t.column_name AS ref_column
FROM selected s
JOIN targets t ON t.db_name = s.db_name AND lower(t.column_name) = lower(s.column_name) AND t.table_name <> s.table_name
