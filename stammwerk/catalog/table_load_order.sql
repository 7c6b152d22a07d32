WITH RECURSIVE
links AS (
    SELECT DISTINCT parent_object_id AS a, ref_object_id AS b
    FROM cat_fk_columns
    WHERE a <> b AND a IN (SELECT object_id FROM cat_tables) AND b IN (SELECT object_id FROM cat_tables)
),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
blocked AS (SELECT a FROM reach WHERE b IN (SELECT a FROM reach WHERE a = b)),
walks AS (
    SELECT object_id, object_id AS b, 1 AS wave FROM cat_tables WHERE object_id NOT IN (FROM blocked)
    UNION
    SELECT w.object_id, l.b, w.wave + 1 FROM walks w JOIN links l ON l.a = w.b
)
SELECT db_name, schema_name, table_name,
       (SELECT count(*) FROM links WHERE a = t.object_id) AS depends_on,
       (SELECT max(wave) FROM walks w WHERE w.object_id = t.object_id) AS wave
FROM cat_tables t
