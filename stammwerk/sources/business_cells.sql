-- Every value of the five business tables as text, with a number for the row it stands in.
WITH cells AS (
    SELECT 'artikel' AS delivered_name, *
    FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM artikel)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'artikelgruppen', *
    FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM artikelgruppen)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'artikellieferant', *
    FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM artikellieferant)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'artikelstueckliste', *
    FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM artikelstueckliste)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'vkpreise', *
    FROM (SELECT row_number() OVER () AS row_id, COLUMNS(*)::VARCHAR FROM vkpreise)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT delivered_name, row_id, name, value FROM cells
