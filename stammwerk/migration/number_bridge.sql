WITH numbered AS MATERIALIZED (
    SELECT mandant, artikelnummer, row_number() OVER (PARTITION BY mandant ORDER BY artikelnummer) AS new_id
    FROM ${migration_scope}
    WHERE migrieren = 'Ja'
)
SELECT a.mandant, a.artikelnummer AS old_number,
       CASE WHEN own.new_id IS NOT NULL THEN 'self' WHEN heir.new_id IS NOT NULL THEN 'successor'
            ELSE 'none' END AS route,
       coalesce(own.artikelnummer, heir.artikelnummer) AS target_number, coalesce(own.new_id, heir.new_id) AS new_id
FROM ${article_keys} a
LEFT JOIN numbered own ON own.mandant = a.mandant AND own.artikelnummer = a.artikelnummer
LEFT JOIN ${successor_mapping} s ON s.mandant = a.mandant AND s.old_number = a.artikelnummer AND s.status = 'resolved'
LEFT JOIN numbered heir ON heir.mandant = a.mandant AND heir.artikelnummer = s.new_number
