SELECT artikelnummer,
       (SELECT min(a.bezeichnung1) FROM artikel a
        WHERE a.mandant IS NOT DISTINCT FROM l.mandant AND a.artikelnummer IS NOT DISTINCT FROM l.artikelnummer
       ) AS artikel_bezeichnung,
       lieferant, bestellnummer AS lieferanten_bestellnr, bezeichnung1 AS lief_bezeichnung1,
       einzelpreis, rabattsatz, mindestbestellmenge, wiederbeschaffungszeit, einkaufsmengeneinheit
FROM artikellieferant l
