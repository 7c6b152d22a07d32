SELECT mandant, lieferant, count(*) AS link_count, count(DISTINCT artikelnummer) AS article_count,
       min(einzelpreis) AS min_price, max(einzelpreis) AS max_price, avg(einzelpreis)::DOUBLE AS avg_price,
       count(*) FILTER (mindestbestellmenge > 0) AS min_order_links
FROM artikellieferant
GROUP BY ALL
