WITH units (table_name, column_name, mandant, spelling) AS (
    SELECT 'artikel', 'basismengeneinheit', mandant, basismengeneinheit FROM artikel
    UNION ALL SELECT 'artikel', 'verkaufsmengeneinheit', mandant, verkaufsmengeneinheit FROM artikel
    UNION ALL SELECT 'artikel', 'lagermengeneinheit', mandant, lagermengeneinheit FROM artikel
    UNION ALL SELECT 'artikellieferant', 'einkaufsmengeneinheit', mandant, einkaufsmengeneinheit FROM artikellieferant
),
names AS (
    SELECT mandant, bezeichnung1,
           nullif(trim(regexp_replace(bezeichnung1, '[' || ${white_space} || ']+', ' ', 'g'), ' '), '') AS tidy
    FROM artikel
)
SELECT table_name, column_name, mandant, ref_number AS old_value, suggested_number AS new_value,
       'reference' AS repair, row_count
FROM ${orphan_quarantine}
WHERE reason = 'miskeyed'
UNION ALL
SELECT table_name, column_name, mandant, spelling, standard_spelling, 'unit', count(*)
FROM units JOIN ${unit_inventory} USING (spelling)
WHERE spelling <> standard_spelling
GROUP BY ALL
UNION ALL
SELECT 'artikel', 'bezeichnung1', mandant, bezeichnung1, tidy, 'name', count(*)
FROM names
WHERE bezeichnung1 IS DISTINCT FROM tidy
GROUP BY ALL
