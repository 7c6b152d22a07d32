WITH reach AS MATERIALIZED ${bom_reach}
SELECT there.mandant, there.a AS artikelnummer, min(there.b) AS cycle_id, count(*) AS cycle_size,
       bool_or(there.a = there.b AND there.depth = 1) AS lists_itself
FROM reach there JOIN reach back ON back.mandant = there.mandant AND back.a = there.b AND back.b = there.a
GROUP BY ALL
