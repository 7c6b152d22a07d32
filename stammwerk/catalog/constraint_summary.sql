WITH judged AS ${selection_reasons},
counted AS (
    SELECT db_name, count(*) AS table_count, count(*) FILTER (in_entities) AS selected_tables FROM judged GROUP BY ALL
),
volume AS (
    SELECT db_name, sum(row_count) AS row_sum, sum(reserved_page_count) AS pages
    FROM judged JOIN cat_partitions USING (object_id)
    WHERE in_entities AND index_id IN (0, 1)
    GROUP BY ALL
),
declared AS (SELECT db_name, count(*) AS declared FROM ${composite_fks} GROUP BY ALL),
kept AS (
    SELECT db_name, count(*) AS kept, count(DISTINCT parent_object_id) AS children,
           count(DISTINCT ref_object_id) AS refs, sum(pair_count) AS pairs
    FROM ${applicable_constraints}
    GROUP BY ALL
)
SELECT db_name, table_count, selected_tables, coalesce(row_sum, 0)::BIGINT AS selected_rows,
       (((coalesce(pages, 0) * 10 + 64) // 128)::BIGINT * 0.1)::DECIMAL(12, 1) AS selected_mb,
       coalesce(declared, 0) AS constraint_count, coalesce(kept, 0) AS applicable,
       coalesce(children, 0) AS child_tables,
       coalesce(refs, 0) AS ref_tables, coalesce(pairs, 0)::BIGINT AS column_pairs
FROM counted LEFT JOIN volume USING (db_name) LEFT JOIN declared USING (db_name) LEFT JOIN kept USING (db_name)
