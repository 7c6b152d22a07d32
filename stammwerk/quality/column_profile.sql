WITH limits AS (
    SELECT delivered_name, lower(column_name) AS name, max_len
    FROM ${delivered_tables} JOIN cat_columns USING (object_id)
    WHERE max_len >= 0
)
SELECT delivered_name AS table_name, name AS column_name,
       count(row_id) AS row_count, count(row_id) - count(value) AS null_rows, count(DISTINCT value) AS distinct_values,
       if(is_text, count(*) FILTER (trim(value, ${white_space}) = ''), NULL) AS blank_rows,
       if(is_text, max(length(value)), NULL)::INT AS max_length,
       if(is_text, count(*) FILTER (length(value) > max_len), NULL) AS overlong_rows
FROM ${business_columns}
LEFT JOIN ${business_cells} USING (delivered_name, name)
LEFT JOIN limits USING (delivered_name, name)
GROUP BY delivered_name, name, is_text
