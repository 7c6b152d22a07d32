WITH aliases (mandant, artikelnummer, kind, alias) AS (
    SELECT mandant, artikelnummer, 'article', artikelnummer FROM artikel
    UNION ALL SELECT mandant, artikelnummer, 'manufacturer', hartikelnummer FROM artikel
    UNION ALL SELECT mandant, artikelnummer, 'drawing', zeichnungsnummer FROM artikel
    UNION ALL SELECT mandant, artikelnummer, 'supplier', bestellnummer FROM artikellieferant
),
successors AS (
    SELECT mandant, old_number AS artikelnummer, new_number FROM ${successor_mapping} WHERE status = 'resolved'
),
entries AS (
    SELECT DISTINCT mandant, upper(regexp_replace(alias, '[^A-Za-z0-9]', '', 'g')) AS search_key, kind, artikelnummer,
           coalesce(new_number, artikelnummer) AS current_number
    FROM aliases JOIN ${article_keys} USING (mandant, artikelnummer) LEFT JOIN successors USING (mandant, artikelnummer)
    WHERE search_key <> ''
)
SELECT *, count(DISTINCT current_number) OVER (PARTITION BY mandant, search_key) AS hits FROM entries
