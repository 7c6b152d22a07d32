WITH counts AS (
    SELECT delivered_name, name, value, count(*) AS copies FROM ${business_cells} WHERE value IS NOT NULL GROUP BY ALL
)
SELECT table_name, column_name, relationship_count, row_count,
       count(value) AS distinct_values, coalesce(max(copies), 0) AS top_value_rows
FROM ${join_columns} j LEFT JOIN counts c ON c.delivered_name = j.delivered_name AND c.name = lower(j.column_name)
GROUP BY ALL
