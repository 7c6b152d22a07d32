WITH a AS (
    SELECT *, coalesce(trim(artikelnummer, ${white_space}), '') AS stripped,
           count(*) OVER (PARTITION BY mandant, artikelnummer) AS copies
    FROM ${enriched_articles}
),
issues AS (
    SELECT mandant, artikelnummer, unnest([
        if(mandant IS NULL OR stripped = '', 'missing_key', NULL),
        if(stripped NOT IN ('', artikelnummer), 'padded_number', NULL),
        if(copies > 1, 'repeated_key', NULL),
        if(stripped LIKE '999%', 'catch_all', NULL),
        if(coalesce(trim(bezeichnung1, ${white_space}), '') = '', 'unnamed', NULL),
        if(warengruppe IS NULL, 'no_group', NULL),
        if(aktiv = 0, 'inactive', NULL),
        if(istverkaufsartikel <> 0 OR istbestellartikel <> 0, NULL, 'not_traded')
    ]) AS issue
    FROM a
)
SELECT mandant, artikelnummer, issue, count(*) AS row_count FROM issues WHERE issue IS NOT NULL GROUP BY ALL
