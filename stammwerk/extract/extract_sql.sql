SELECT mandant, ursprungsland, count(*) AS article_rows, count(*) FILTER (supplied) AS with_supplier,
       count(*) FILTER (priced) AS with_sales_price, count(*) FILTER (gesperrt IS NOT TRUE) AS unlocked
FROM (
    SELECT *,
           EXISTS (FROM artikellieferant l
           WHERE l.mandant = a.mandant AND l.artikelnummer = a.artikelnummer) AS supplied,
           EXISTS (FROM vkpreise p WHERE p.mandant = a.mandant AND p.artikelnummer = a.artikelnummer) AS priced
    FROM artikel a
)
GROUP BY ALL
