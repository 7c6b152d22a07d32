WITH ranges AS (
    SELECT mandant, lieferant, artikelnummer, count(*) OVER (PARTITION BY mandant, artikelnummer) AS sources
    FROM artikellieferant
    WHERE mandant IS NOT NULL AND trim(lieferant, ${white_space}) <> ''
    GROUP BY mandant, lieferant, artikelnummer
)
SELECT mandant, lieferant, count(artikelnummer) AS article_count,
       count(*) FILTER (migrieren = 'Ja') AS migrating_articles,
       count(*) FILTER (migrieren = 'Ja' AND sources = 1) AS sole_source_articles,
       CASE WHEN sole_source_articles > 0 THEN 'required' WHEN migrating_articles > 0 THEN 'replaceable' ELSE 'drop' END
           AS verdict
FROM ranges LEFT JOIN ${migration_scope} USING (mandant, artikelnummer)
GROUP BY mandant, lieferant
