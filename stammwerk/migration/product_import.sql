WITH facts AS (
    SELECT mandant, artikelnummer,
           CASE min(artikelart) WHEN 1 THEN 'service' WHEN 2 THEN 'combination' ELSE 'goods' END AS product_type,
           count(*) FILTER (istverkaufsartikel <> 0) > 0 AS sellable,
           count(*) FILTER (istbestellartikel <> 0) > 0 AS purchasable
    FROM artikel
    GROUP BY mandant, artikelnummer
)
SELECT mandant, artikelnummer, nullif(trim(bezeichnung1, ${white_space}), '') AS product_name, product_type,
       sellable, purchasable, has_bom, group_path AS category,
       if(product_name IS NULL OR trim(artikelnummer, ${white_space}) = '', 'held', 'ready') AS status
FROM ${migration_scope}
JOIN facts USING (mandant, artikelnummer)
LEFT JOIN ${group_hierarchy} USING (mandant, artikelgruppe)
WHERE migrieren = 'Ja'
