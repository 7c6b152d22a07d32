-- The distinct steps from an assembly a to a component b, with the summed usable quantity.
SELECT mandant, stueckliste AS a, element AS b, sum(if(menge > 0, menge, 0))::DOUBLE AS menge
FROM artikelstueckliste
WHERE mandant IS NOT NULL AND stueckliste IS NOT NULL AND element IS NOT NULL
GROUP BY ALL
