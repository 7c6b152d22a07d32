WITH judged AS (
    SELECT mandant, artikelnummer, min(a.bezeichnung1) AS bezeichnung1, min(artikelgruppe) AS artikelgruppe,
           min(a.aktiv) AS aktiv,
           concat_ws(
               ',',
               if(bool_or(a.aktiv = 0), 'inactive', NULL),
               if(trim(artikelnummer, ${white_space}) LIKE '999%', 'catch_all', NULL),
               if(bool_or(coalesce(trim(a.bezeichnung1, ${white_space}), '') = ''), 'unnamed', NULL),
               if(bool_or(isteinmalartikel <> 0), 'one_off', NULL)
           ) AS reasons
    FROM artikel a
    WHERE mandant IS NOT NULL AND artikelnummer IS NOT NULL
    GROUP BY mandant, artikelnummer
)
SELECT mandant, artikelnummer, bezeichnung1, artikelgruppe, aktiv,
       (SELECT count(*) FROM artikellieferant l WHERE l.mandant = j.mandant AND l.artikelnummer = j.artikelnummer)
           AS anzahllieferanten,
       EXISTS (FROM vkpreise p WHERE p.mandant = j.mandant AND p.artikelnummer = j.artikelnummer AND einzelpreis > 0)
           AS has_price,
       EXISTS (FROM artikelstueckliste b WHERE b.mandant = j.mandant AND b.stueckliste = j.artikelnummer) AS has_bom,
       reasons, o.migrieren AS reviewer_decision, coalesce(o.migrieren, if(reasons = '', 'Ja', 'Nein')) AS migrieren
FROM judged j LEFT JOIN ${review_merge} o USING (mandant, artikelnummer)
