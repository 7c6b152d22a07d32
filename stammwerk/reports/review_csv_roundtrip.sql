SELECT mandant, nullif(artikelnummer, '') AS artikelnummer, nullif(bezeichnung1, '') AS bezeichnung1,
       nullif(artikelgruppe, '') AS artikelgruppe, nullif(ursprungsland, '') AS ursprungsland,
       aktiv, gewicht, nullif(langtext, '') AS langtext
FROM artikel
