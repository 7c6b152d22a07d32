SELECT g.* EXCLUDE (mandant), (SELECT count(*) FROM artikel a WHERE a.artikelgruppe = g.artikelgruppe) AS anzahlartikel
FROM artikelgruppen g
