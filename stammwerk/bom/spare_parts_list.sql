WITH products AS (
    SELECT mandant, artikelnummer AS a
    FROM artikel
    WHERE istverkaufsartikel <> 0
    EXCEPT SELECT mandant, b
    FROM ${bom_steps}
),
spares AS (
    SELECT mandant, artikelnummer AS b, count(*) FILTER (istverschleissteil <> 0) > 0 AS is_wear_part
    FROM artikel
    WHERE istersatzteil <> 0 OR istverschleissteil <> 0
    GROUP BY ALL
),
successors AS (SELECT mandant, old_number AS b, new_number FROM ${successor_mapping} WHERE status = 'resolved')
SELECT mandant, a AS product, b AS spare_part, depth AS min_depth, is_wear_part, coalesce(new_number, b) AS order_number
FROM ${bom_reach}
JOIN products USING (mandant, a)
JOIN spares USING (mandant, b)
LEFT JOIN successors USING (mandant, b)
