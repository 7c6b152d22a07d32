WITH bridge AS MATERIALIZED ${number_bridge}
SELECT b.mandant, stueckliste, coalesce(t.target_number, element) AS component,
       CASE WHEN t.target_number IS NULL THEN 'no_target'
            WHEN t.target_number = stueckliste THEN 'self_reference'
            WHEN menge IS NULL OR menge <= 0 THEN 'bad_quantity'
            ELSE 'ready' END AS status,
       sum(menge)::DECIMAL(29, 4) AS menge, min(sortierung) AS sortierung, count(*) AS line_count,
       count(*) FILTER (t.target_number <> element) AS replaced_lines
FROM artikelstueckliste b
JOIN bridge s ON s.mandant = b.mandant AND s.old_number = b.stueckliste AND s.route = 'self'
LEFT JOIN bridge t ON t.mandant = b.mandant AND t.old_number = b.element
GROUP BY 1, 2, 3, 4
