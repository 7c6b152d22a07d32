-- Every component b that an assembly a reaches, with the fewest steps.
WITH RECURSIVE
steps AS MATERIALIZED ${bom_steps},
reach (mandant, a, b, depth) USING KEY (mandant, a, b) AS (
    SELECT mandant, a, b, 1 FROM steps
    UNION ALL
    SELECT DISTINCT r.mandant, r.a, s.b, r.depth + 1
    FROM reach r
    JOIN steps s ON s.mandant = r.mandant AND s.a = r.b
    ANTI JOIN recurring.reach seen ON seen.mandant = r.mandant AND seen.a = r.a AND seen.b = s.b
)
SELECT * FROM reach
