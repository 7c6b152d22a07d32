WITH uses (table_name, column_name, mandant, ref_number) AS (
    SELECT 'artikellieferant', 'artikelnummer', mandant, artikelnummer FROM artikellieferant
    UNION ALL SELECT 'vkpreise', 'artikelnummer', mandant, artikelnummer FROM vkpreise
    UNION ALL SELECT 'artikelstueckliste', 'stueckliste', mandant, stueckliste FROM artikelstueckliste
    UNION ALL SELECT 'artikelstueckliste', 'element', mandant, element FROM artikelstueckliste
),
orphans AS (
    SELECT u.*, count(*) AS row_count
    FROM uses u ANTI JOIN artikel a ON a.mandant = u.mandant AND a.artikelnummer = u.ref_number
    GROUP BY ALL
),
suggested AS (
    SELECT o.*, if(count(DISTINCT a.artikelnummer) = 1, min(a.artikelnummer), NULL) AS suggested_number
    FROM orphans o
    LEFT JOIN artikel a ON a.mandant = o.mandant
         AND lower(trim(a.artikelnummer, ${white_space})) = lower(trim(o.ref_number, ${white_space}))
    GROUP BY ALL
)
SELECT table_name, column_name, mandant, ref_number,
       CASE WHEN mandant IS NULL OR ref_number IS NULL THEN 'null_key'
            WHEN suggested_number IS NULL THEN 'unknown'
            ELSE 'miskeyed' END AS reason,
       suggested_number, row_count
FROM suggested
