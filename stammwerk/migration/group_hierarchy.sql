WITH RECURSIVE
named AS (
    SELECT mandant, artikelgruppe,
           min(vaterartikelgruppe) FILTER (trim(vaterartikelgruppe, ${white_space}) <> '') AS parent
    FROM artikelgruppen
    WHERE mandant IS NOT NULL AND artikelgruppe IS NOT NULL
    GROUP BY ALL
),
nodes AS MATERIALIZED (
    SELECT n.mandant, n.artikelgruppe, p.artikelgruppe AS parent_group,
           (SELECT count(*)
           FROM artikel a
           WHERE a.mandant = n.mandant AND a.artikelgruppe = n.artikelgruppe) AS direct_articles
    FROM named n LEFT JOIN named p ON p.mandant = n.mandant AND p.artikelgruppe = n.parent
),
rooted AS (
    SELECT mandant, artikelgruppe, [artikelgruppe] AS codes, direct_articles AS own
    FROM nodes
    WHERE parent_group IS NULL
    UNION ALL
    SELECT n.mandant, n.artikelgruppe, list_append(r.codes, n.artikelgruppe), n.direct_articles
    FROM rooted r JOIN nodes n ON n.mandant = r.mandant AND n.parent_group = r.artikelgruppe
)
SELECT mandant, artikelgruppe, parent_group, if(codes IS NULL, 'cycle', 'ok') AS status, len(codes)::INT AS depth,
       list_aggregate(codes, 'string_agg', '/') AS group_path, codes[1] AS ebene1, codes[2] AS ebene2,
       codes[3] AS ebene3,
       direct_articles,
       (SELECT sum(below.own)::BIGINT FROM rooted below
        WHERE below.mandant = nodes.mandant AND list_contains(below.codes, nodes.artikelgruppe)) AS subtree_articles
FROM nodes LEFT JOIN rooted USING (mandant, artikelgruppe)
