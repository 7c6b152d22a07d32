WITH prices AS (
    SELECT mandant, artikelnummer AS component, min(einzelpreis)::DOUBLE AS price
    FROM artikellieferant
    WHERE einzelpreis > 0
    GROUP BY ALL
),
costs AS (
    SELECT mandant, assembly AS stueckliste, sum(total_menge * coalesce(price, 0)) AS material_cost,
           count(price) = count(*) AS fully_priced
    FROM ${bom_explosion} LEFT JOIN prices USING (mandant, component)
    WHERE is_leaf
    GROUP BY ALL
)
SELECT * FROM (SELECT DISTINCT mandant, a AS stueckliste FROM ${bom_steps}) LEFT JOIN costs USING (mandant, stueckliste)
