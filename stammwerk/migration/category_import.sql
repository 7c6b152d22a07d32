WITH RECURSIVE
tree AS MATERIALIZED ${group_hierarchy},
placed AS (
    SELECT mandant, artikelnummer, artikelgruppe, parent_group
    FROM ${migration_scope} JOIN tree USING (mandant, artikelgruppe)
    SEMI JOIN (FROM ${product_import} WHERE status = 'ready') USING (mandant, artikelnummer)
    WHERE status = 'ok'
    UNION ALL
    SELECT p.mandant, p.artikelnummer, t.artikelgruppe, t.parent_group
    FROM placed p JOIN tree t ON t.mandant = p.mandant AND t.artikelgruppe = p.parent_group
),
counted AS (SELECT mandant, artikelgruppe, count(*) AS placed FROM placed GROUP BY ALL)
SELECT mandant, artikelgruppe, group_path AS category,
       (SELECT coalesce(min(nullif(trim(bezeichnung, ${white_space}), '')), tree.artikelgruppe)
        FROM artikelgruppen g WHERE g.mandant = tree.mandant AND g.artikelgruppe = tree.artikelgruppe) AS category_name,
       parent_group, depth, coalesce(placed, 0) AS products,
       CASE WHEN tree.status = 'cycle' THEN 'cycle' WHEN placed > 0 THEN 'ready' ELSE 'unused' END AS status
FROM tree LEFT JOIN counted USING (mandant, artikelgruppe)
