WITH RECURSIVE
stars AS MATERIALIZED (
    SELECT mandant, artikelnummer AS member,
           min(artikelnummer) OVER (PARTITION BY mandant, match_field, match_value) AS hub
    FROM ${duplicate_candidates}
),
links AS MATERIALIZED (SELECT mandant, member AS a, hub AS b FROM stars UNION SELECT mandant, hub, member FROM stars),
reach AS (
    SELECT mandant, hub AS artikelnummer, hub FROM stars
    UNION
    SELECT r.mandant, l.b, r.hub
    FROM reach r
    JOIN links l ON l.mandant = r.mandant AND l.a = r.artikelnummer AND l.b > r.hub
)
SELECT mandant, artikelnummer, min(hub) AS cluster_id, count(*) OVER (PARTITION BY mandant, min(hub)) AS cluster_size
FROM reach
GROUP BY mandant, artikelnummer
