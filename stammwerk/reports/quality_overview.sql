WITH a AS MATERIALIZED ${enriched_articles}
SELECT 1 AS pos, 'Gesamtzahl Artikel' AS kennzahl, count(*) AS wert FROM a
UNION ALL SELECT 2, 'davon Verkaufsartikel', count(*) FROM a WHERE istverkaufsartikel <> 0
UNION ALL SELECT 3, 'davon Bestellartikel', count(*) FROM a WHERE istbestellartikel <> 0
UNION ALL SELECT 4, 'Verkauf UND Einkauf', count(*) FROM a WHERE istverkaufsartikel <> 0 AND istbestellartikel <> 0
UNION ALL SELECT 5, 'weder Verkauf noch Einkauf', count(*) FROM a
          WHERE coalesce(istverkaufsartikel, 0) = 0 AND coalesce(istbestellartikel, 0) = 0
UNION ALL SELECT 6, 'als Ersatzteil markiert', count(*) FROM a WHERE istersatzteil <> 0
UNION ALL SELECT 7, 'als Verschleissteil markiert', count(*) FROM a WHERE istverschleissteil <> 0
UNION ALL SELECT 8, 'Fertigungsartikel', count(*) FROM a WHERE istfertigungsartikel <> 0
UNION ALL SELECT 9, 'Unterbaugruppen', count(*) FROM a WHERE istunterbaugruppe <> 0
UNION ALL SELECT 10, 'mit Stueckliste (Vater)', count(*) FROM a WHERE hatstueckliste
UNION ALL SELECT 11, 'mit mindestens 1 Lieferant', count(*) FROM a WHERE anzahllieferanten > 0
UNION ALL SELECT 12, 'inaktiv (Aktiv = Nein)', count(*) FROM a WHERE aktiv = 0
UNION ALL SELECT 13, 'ohne Bezeichnung1', count(*) FROM a WHERE coalesce(trim(bezeichnung1, ${white_space}), '') = ''
UNION ALL SELECT 14, 'ohne zugeordnete Warengruppe', count(*) FROM a WHERE warengruppe IS NULL
UNION ALL SELECT 15, 'Artikelnummer beginnt mit ''999''', count(*)
          FROM a
          WHERE trim(artikelnummer, ${white_space}) LIKE '999%'
UNION ALL SELECT 16, 'Anzahl Warengruppen', count(*) FROM (SELECT DISTINCT mandant, artikelgruppe FROM artikelgruppen)
UNION ALL SELECT 17, 'Anzahl Lieferanten-Zuordnungen', count(*) FROM artikellieferant
UNION ALL SELECT 18, 'Anzahl Stuecklisten-Positionen', count(*) FROM artikelstueckliste
