WITH uses AS (
    SELECT mandant, element, stueckliste, sum(menge)::DECIMAL(29, 4) AS menge, count(*) AS line_count
    FROM artikelstueckliste
    WHERE mandant IS NOT NULL AND stueckliste IS NOT NULL AND element IS NOT NULL
    GROUP BY ALL
)
SELECT mandant, element, stueckliste,
       (SELECT min(bezeichnung1) FROM artikel a WHERE a.mandant = u.mandant AND a.artikelnummer = u.stueckliste)
           AS assembly_name,
       menge, line_count, count(*) OVER (PARTITION BY mandant, element) AS assembly_count
FROM uses u
