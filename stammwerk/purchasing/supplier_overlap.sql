WITH ranges AS (
    SELECT mandant, lieferant, artikelnummer, count(*) OVER (PARTITION BY mandant, lieferant) AS articles
    FROM artikellieferant
    WHERE trim(lieferant, ${white_space}) <> ''
      AND trim(artikelnummer, ${white_space}) <> '' AND trim(artikelnummer, ${white_space}) NOT LIKE '999%'
    GROUP BY mandant, lieferant, artikelnummer
)
SELECT mandant, a.lieferant AS supplier_a, b.lieferant AS supplier_b, a.articles AS articles_a,
       b.articles AS articles_b,
       count(*) AS shared_articles, count(*) / (a.articles + b.articles - count(*)) AS similarity
FROM ranges a JOIN ranges b USING (mandant, artikelnummer)
WHERE a.lieferant < b.lieferant
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) >= 3 AND 2 * count(*) >= least(a.articles, b.articles)
