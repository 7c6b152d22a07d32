WITH RECURSIVE
steps AS MATERIALIZED ${bom_steps},
reach AS MATERIALIZED ${bom_reach},
blocked AS (SELECT mandant, a FROM reach SEMI JOIN (FROM reach WHERE a = b) USING (mandant, b)),
paths AS (
    SELECT mandant, a, b, menge, 1 AS depth FROM steps ANTI JOIN blocked USING (mandant, a)
    UNION ALL
    SELECT p.mandant, p.a, s.b, p.menge * s.menge, p.depth + 1
    FROM paths p
    JOIN steps s ON s.mandant = p.mandant AND s.a = p.b
)
SELECT mandant, a AS assembly, b AS component, sum(menge) AS total_menge, min(depth) AS min_depth,
       max(depth) AS max_depth,
       NOT EXISTS (FROM steps s WHERE s.mandant = p.mandant AND s.a = p.b) AS is_leaf
FROM paths p
GROUP BY mandant, a, b
