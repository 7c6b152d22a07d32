-- 128 pages make one MB; the integer division rounds half up to tenths.
SELECT db_name, schema_name, table_name, sum(row_count)::BIGINT AS row_count,
       (((sum(reserved_page_count) * 10 + 64) // 128)::BIGINT * 0.1)::DECIMAL(12, 1) AS size_mb
FROM cat_tables JOIN cat_partitions USING (object_id)
WHERE index_id IN (0, 1)
GROUP BY object_id, db_name, schema_name, table_name
