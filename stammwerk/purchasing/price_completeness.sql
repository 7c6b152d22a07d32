WITH counted AS (
    SELECT mandant, artikelnummer,
           (SELECT count(*) FROM vkpreise p
            WHERE p.mandant = a.mandant AND p.artikelnummer = a.artikelnummer AND einzelpreis > 0) AS sales_prices,
           (SELECT count(*) FROM artikellieferant p
            WHERE p.mandant = a.mandant AND p.artikelnummer = a.artikelnummer AND einzelpreis > 0) AS purchase_prices
    FROM ${article_keys} a
)
SELECT *,
       if(sales_prices > 0, if(purchase_prices > 0, 'both', 'sales_only'),
           if(purchase_prices > 0, 'purchase_only', 'neither'))
           AS price_class
FROM counted
