SELECT artikelnummer, bezeichnung1, bezeichnung2, matchcode, artikelgruppe, artikelart, stuecklistentyp,
       CASE WHEN COLUMNS('^ist') IS NULL THEN '' WHEN COLUMNS('^ist') = 0 THEN 'Nein' ELSE 'Ja' END,
       ersatzartikelnummer, hersteller, hartikelnummer, zeichnungsnummer,
       basismengeneinheit, verkaufsmengeneinheit, lagermengeneinheit,
       CASE WHEN lagerfuehrung IS NULL THEN '' WHEN lagerfuehrung = 0 THEN 'Nein' ELSE 'Ja' END AS lagerfuehrung,
       CASE WHEN chargenpflicht IS NULL THEN '' WHEN chargenpflicht = 0 THEN 'Nein' ELSE 'Ja' END AS chargenpflicht,
       CASE WHEN aktiv IS NULL THEN '' WHEN aktiv = 0 THEN 'Nein' ELSE 'Ja' END AS aktiv,
       warennummer, ursprungsland, warengruppe, anzahllieferanten, if(hatstueckliste, 'Ja', 'Nein') AS hatstueckliste
FROM ${enriched_articles}
