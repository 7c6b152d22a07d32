WITH judged AS MATERIALIZED ${migration_scope}
SELECT r.mandant, needed.artikelnummer, needed.reasons, min(depth) AS min_depth,
       count(*) FILTER (depth = 1) AS direct_users
FROM ${bom_reach} r
JOIN judged product ON product.mandant = r.mandant AND product.artikelnummer = r.a AND product.migrieren = 'Ja'
JOIN judged needed ON needed.mandant = r.mandant AND needed.artikelnummer = r.b AND needed.migrieren = 'Nein'
GROUP BY ALL
