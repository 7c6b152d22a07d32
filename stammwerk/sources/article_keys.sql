-- The articles: distinct keys with neither part null.
SELECT DISTINCT mandant, artikelnummer FROM artikel WHERE mandant IS NOT NULL AND artikelnummer IS NOT NULL
