WITH cells AS MATERIALIZED (SELECT * FROM ${business_cells} JOIN ${delivered_tables} USING (delivered_name)),
business AS (SELECT object_id FROM ${delivered_tables} WHERE delivered_name <> 'artikeljournal'),
pairs AS (
    SELECT *, dense_rank() OVER (ORDER BY constraint_id, fk_name, parent_object_id, ref_object_id) AS fk
    FROM ${foreign_key_pairs}
    WHERE parent_object_id IN (FROM business) AND ref_object_id IN (FROM business)
),
held AS (
    SELECT fk, row_id, list(value ORDER BY ord) AS parts, count(value) = count(*) AS complete
    FROM pairs JOIN cells ON object_id = parent_object_id AND name = lower(parent_column)
    GROUP BY ALL
),
allowed AS (
    SELECT DISTINCT fk, list(value ORDER BY ord) AS parts, true AS found
    FROM pairs JOIN cells ON object_id = ref_object_id AND name = lower(ref_column)
    GROUP BY fk, row_id
)
SELECT constraint_id, fk_name, parent_table, ref_table,
       count(row_id) AS child_rows,
       count(*) FILTER (NOT complete) AS null_key_rows,
       count(*) FILTER (complete AND found IS NULL) AS orphan_rows,
       count(DISTINCT parts) FILTER (complete AND found IS NULL) AS orphan_keys
FROM (SELECT DISTINCT fk, constraint_id, fk_name, parent_table, ref_table FROM pairs)
LEFT JOIN held USING (fk)
LEFT JOIN allowed USING (fk, parts)
GROUP BY ALL
