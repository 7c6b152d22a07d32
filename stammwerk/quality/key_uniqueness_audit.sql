WITH members AS (
    SELECT *
    FROM cat_index_columns JOIN cat_columns USING (object_id, column_id) JOIN ${delivered_tables} USING (object_id)
    WHERE (is_primary_key OR is_unique) AND NOT is_included AND delivered_name <> 'artikeljournal'
),
declared AS (
    SELECT table_name, index_id, string_agg(column_name, ',' ORDER BY key_ordinal, column_id) AS key_columns, row_count
    FROM members
    GROUP BY ALL
),
keyed AS (
    SELECT table_name, index_id, row_id, list(value ORDER BY column_id) AS parts
    FROM members m JOIN ${business_cells} c ON c.delivered_name = m.delivered_name AND name = lower(column_name)
    GROUP BY table_name, index_id, row_id
    HAVING count(value) = count(*)
),
counted AS (SELECT table_name, index_id, parts, count(*) AS copies FROM keyed GROUP BY ALL)
SELECT table_name, index_id, key_columns, row_count,
       (row_count - coalesce(sum(copies), 0))::BIGINT AS null_key_rows,
       count(copies) AS distinct_keys,
       count(*) FILTER (copies > 1) AS repeated_keys,
       coalesce(max(copies), 0) AS max_rows_per_key
FROM declared LEFT JOIN counted USING (table_name, index_id)
GROUP BY table_name, index_id, key_columns, row_count
