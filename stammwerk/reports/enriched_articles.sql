-- Every article row with its group name, supplier rows and BOM flag. Null keys match each other.
SELECT a.*,
       (SELECT min(bezeichnung) FROM artikelgruppen g
        WHERE g.mandant IS NOT DISTINCT FROM a.mandant AND g.artikelgruppe IS NOT DISTINCT FROM a.artikelgruppe
       ) AS warengruppe,
       (SELECT count(*) FROM artikellieferant l
        WHERE l.mandant IS NOT DISTINCT FROM a.mandant AND l.artikelnummer IS NOT DISTINCT FROM a.artikelnummer
       ) AS anzahllieferanten,
       EXISTS (FROM artikelstueckliste b
               WHERE b.mandant IS NOT DISTINCT FROM a.mandant AND b.stueckliste IS NOT DISTINCT FROM a.artikelnummer
       ) AS hatstueckliste
FROM artikel a
