WITH codes (mandant, match_field, match_value, artikelnummer) AS (
    SELECT mandant, 'matchcode', lower(trim(matchcode, ${white_space})), artikelnummer FROM artikel
    UNION
    SELECT mandant, 'hartikelnummer', lower(trim(hartikelnummer, ${white_space})), artikelnummer FROM artikel
)
SELECT *, count(*) OVER (PARTITION BY mandant, match_field, match_value) AS group_size
FROM codes
WHERE mandant IS NOT NULL AND artikelnummer IS NOT NULL AND match_value <> ''
QUALIFY group_size >= 2
