-- The columns of the five business tables, and whether they hold text.
SELECT delivered_name, column_name AS name, column_type = 'VARCHAR' AS is_text
FROM (
    SELECT 'artikel' AS delivered_name, * FROM (DESCRIBE artikel)
    UNION ALL SELECT 'artikelgruppen', * FROM (DESCRIBE artikelgruppen)
    UNION ALL SELECT 'artikellieferant', * FROM (DESCRIBE artikellieferant)
    UNION ALL SELECT 'artikelstueckliste', * FROM (DESCRIBE artikelstueckliste)
    UNION ALL SELECT 'vkpreise', * FROM (DESCRIBE vkpreise)
)
