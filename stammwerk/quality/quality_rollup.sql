SELECT CASE grouping(mandant, artikelgruppe) WHEN 0 THEN 'group' WHEN 1 THEN 'tenant' ELSE 'total' END AS grain,
       mandant, artikelgruppe,
       count(*) AS article_rows,
       count(*) FILTER (aktiv = 0) AS inactive,
       count(*) FILTER (coalesce(trim(bezeichnung1, ${white_space}), '') = '') AS unnamed,
       count(*) FILTER (trim(artikelnummer, ${white_space}) LIKE '999%') AS catch_all,
       count(*) FILTER (istbestellartikel <> 0 AND anzahllieferanten = 0) AS bought_without_supplier
FROM ${enriched_articles}
GROUP BY ROLLUP (mandant, artikelgruppe)
