WITH business AS (FROM ${delivered_tables} WHERE delivered_name <> 'artikeljournal'),
counts AS MATERIALIZED (
    SELECT table_name, name, value, count(*) AS copies
    FROM ${business_cells} JOIN business USING (delivered_name)
    WHERE value IS NOT NULL
    GROUP BY ALL
),
guesses AS (
    SELECT *,
           NOT EXISTS (FROM counts WHERE table_name = ref_table AND name = lower(ref_column) AND copies > 1) AS ref_is_unique
    FROM ${infer_relationships}
    WHERE db_name = 'ERP_STAMM'
      AND parent_table IN (SELECT table_name FROM business) AND ref_table IN (SELECT table_name FROM business)
)
SELECT parent_table, parent_column, ref_table, ref_column,
       count(p.value) AS parent_values, count(r.value) AS matched_values,
       count(r.value) / nullif(count(p.value), 0) AS containment,
       coalesce(sum(p.copies) FILTER (r.value IS NULL), 0)::BIGINT AS unmatched_rows,
       ref_is_unique
FROM guesses
LEFT JOIN counts p ON p.table_name = parent_table AND p.name = lower(parent_column)
LEFT JOIN counts r ON r.table_name = ref_table AND r.name = lower(ref_column) AND r.value = p.value
GROUP BY ALL
