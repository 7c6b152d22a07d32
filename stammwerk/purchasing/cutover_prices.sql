WITH costs AS (
    SELECT mandant, artikelnummer, min(einzelpreis) AS purchase_price
    FROM artikellieferant
    WHERE einzelpreis > 0
    GROUP BY ALL
)
SELECT mandant, artikelnummer, preisliste, gueltigab, einzelpreis, purchase_price,
       (einzelpreis - purchase_price)::DECIMAL(19, 4) AS margin
FROM vkpreise JOIN ${article_keys} USING (mandant, artikelnummer) LEFT JOIN costs USING (mandant, artikelnummer)
WHERE einzelpreis > 0 AND (gueltigab IS NULL OR gueltigab <= DATE '2026-09-01')
QUALIFY row_number() OVER (
    PARTITION BY mandant, artikelnummer, preisliste ORDER BY gueltigab DESC NULLS LAST, einzelpreis DESC
) = 1
