WITH offers AS (
    SELECT *, einzelpreis * (100 - coalesce(rabattsatz, 0)) * 0.01 AS net
    FROM artikellieferant SEMI JOIN artikel USING (mandant, artikelnummer)
    WHERE trim(lieferant, ${white_space}) <> '' AND einzelpreis > 0
      AND coalesce(rabattsatz, 0) >= 0 AND coalesce(rabattsatz, 0) < 100
)
SELECT mandant, artikelnummer, lieferant, round(net, 4)::DECIMAL(19, 4) AS net_price, wiederbeschaffungszeit,
       count(DISTINCT lieferant) OVER (PARTITION BY mandant, artikelnummer) AS supplier_count
FROM offers
QUALIFY row_number() OVER (PARTITION BY mandant, artikelnummer ORDER BY net, wiederbeschaffungszeit NULLS LAST,
    lieferant) = 1
