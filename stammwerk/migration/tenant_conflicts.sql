SELECT artikelnummer, count(DISTINCT mandant) AS tenant_count,
       count(DISTINCT nullif(lower(trim(bezeichnung1, ${white_space})), '')) AS name_count,
       count(DISTINCT nullif(lower(trim(artikelgruppe, ${white_space})), '')) AS group_count,
       count(DISTINCT nullif(lower(trim(basismengeneinheit, ${white_space})), '')) AS unit_count,
       name_count > 1 OR group_count > 1 OR unit_count > 1 AS has_conflict
FROM artikel
WHERE mandant IS NOT NULL AND trim(artikelnummer, ${white_space}) <> ''
GROUP BY artikelnummer
HAVING tenant_count >= 2
