SELECT mandant, artikelnummer, bezeichnung1, artikelgruppe, aktiv, geaendertam,
       count(*) OVER (PARTITION BY mandant, artikelnummer) AS row_count
FROM artikel
QUALIFY row_number() OVER (
    PARTITION BY mandant, artikelnummer
    ORDER BY geaendertam DESC NULLS LAST, bezeichnung1 NULLS LAST, artikelgruppe NULLS LAST, aktiv NULLS LAST
) = 1
