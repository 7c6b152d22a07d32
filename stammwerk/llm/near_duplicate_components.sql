WITH RECURSIVE
split AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
sets AS MATERIALIZED (
    SELECT doc_id,
           list_sort(list_distinct([array_to_string(words[first:first + 4], ' ')
                                    FOR first IN range(1, least(len(words), greatest(len(words) - 4, 1)) + 1)])) AS shingles
    FROM split
),
members AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable (doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT r.doc_id, l.other_id FROM reachable r JOIN links l ON l.doc_id = r.other_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
       if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS class_id
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reachable GROUP BY doc_id) USING (doc_id)
