WITH latest AS (
    SELECT * FROM artikeljournal
    WHERE mandant IS NOT NULL AND artikelnummer IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mandant, artikelnummer ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT * EXCLUDE (gewicht, gesperrt, langtext, bild, geaendertam, zeilenversion)
FROM artikel ANTI JOIN latest USING (mandant, artikelnummer)
UNION ALL BY NAME
SELECT * EXCLUDE (op, changed_at, received_at) FROM latest WHERE op <> 'D'
