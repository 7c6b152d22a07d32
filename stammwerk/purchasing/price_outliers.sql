WITH prices AS (
    SELECT mandant, artikelnummer, lieferant, einzelpreis
    FROM artikellieferant
    WHERE einzelpreis > 0 AND trim(artikelnummer, ${white_space}) NOT LIKE '999%'
),
medians AS (
    SELECT mandant, artikelnummer, list(einzelpreis ORDER BY einzelpreis)[(count(*) + 1) // 2] AS median_price,
           count(*) AS price_count
    FROM prices
    GROUP BY mandant, artikelnummer
)
SELECT *, if(einzelpreis > median_price, 'high', 'low') AS direction
FROM prices JOIN medians USING (mandant, artikelnummer)
WHERE price_count >= 3 AND (einzelpreis > 10 * median_price OR 10 * einzelpreis < median_price)
