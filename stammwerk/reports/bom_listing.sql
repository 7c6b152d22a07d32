WITH assemblies AS (SELECT mandant, artikelnummer AS stueckliste, bezeichnung1 AS vater_bezeichnung FROM artikel),
components AS (SELECT mandant, artikelnummer AS element, bezeichnung1 AS komponenten_bezeichnung FROM artikel)
SELECT stueckliste AS vater_artikel, vater_bezeichnung, element AS komponente, komponenten_bezeichnung, menge,
       sortierung
FROM artikelstueckliste LEFT JOIN assemblies USING (mandant, stueckliste) LEFT JOIN components USING (mandant, element)
