-- Chains are walked backwards from their ends, so whatever is never reached loops.
WITH RECURSIVE
links AS MATERIALIZED (
    SELECT mandant, artikelnummer AS old_number, min(ersatzartikelnummer) AS successor
    FROM artikel
    WHERE mandant IS NOT NULL AND artikelnummer IS NOT NULL AND trim(ersatzartikelnummer, ${white_space}) <> ''
    GROUP BY ALL
),
ending AS (
    SELECT mandant, old_number, successor AS new_number, 1 AS depth
    FROM links l ANTI JOIN links onward ON onward.mandant = l.mandant AND onward.old_number = l.successor
    UNION ALL
    SELECT l.mandant, l.old_number, e.new_number, e.depth + 1
    FROM ending e JOIN links l ON l.mandant = e.mandant AND l.successor = e.old_number
)
SELECT mandant, old_number, new_number, depth,
       CASE WHEN depth IS NULL THEN 'cycle'
            WHEN EXISTS (FROM artikel a WHERE a.mandant = links.mandant AND a.artikelnummer = new_number)
                 THEN 'resolved'
            ELSE 'dangling' END AS status
FROM links LEFT JOIN ending USING (mandant, old_number)
