-- The catalog tables of the company database whose rows were delivered, with their shape.
WITH delivered (delivered_name, row_count, column_count) AS (
    SELECT 'artikel', count(*), (SELECT count(*) FROM (DESCRIBE artikel)) FROM artikel
    UNION ALL
    SELECT 'artikelgruppen', count(*), (SELECT count(*) FROM (DESCRIBE artikelgruppen)) FROM artikelgruppen
    UNION ALL
    SELECT 'artikellieferant', count(*), (SELECT count(*) FROM (DESCRIBE artikellieferant)) FROM artikellieferant
    UNION ALL
    SELECT 'artikelstueckliste', count(*), (SELECT count(*) FROM (DESCRIBE artikelstueckliste)) FROM artikelstueckliste
    UNION ALL
    SELECT 'vkpreise', count(*), (SELECT count(*) FROM (DESCRIBE vkpreise)) FROM vkpreise
    UNION ALL
    SELECT 'artikeljournal', count(*), (SELECT count(*) FROM (DESCRIBE artikeljournal)) FROM artikeljournal
)
SELECT object_id, schema_name, table_name, delivered_name, row_count, column_count::INT AS column_count
FROM cat_tables JOIN delivered ON delivered_name = regexp_replace(lower(table_name), '^khk', '')
WHERE db_name = 'ERP_STAMM'
