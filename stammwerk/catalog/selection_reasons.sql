-- Every table with the reason for or against extracting it.
SELECT t.*,
       CASE
           WHEN lower(t.table_name) = 'khknummernkreise' THEN 'extra'
           WHEN c.hops IS NULL THEN 'unrelated'
           WHEN regexp_matches(
               c.table_name,
               'beleg|buchung|journal|bewegung|bewertung|archiv|histo|logbuch|protokoll|print|import|abgleich|dispo|'
               || 'planung|webshop|stat|opportunity|vermietung|liquid|kosten|^(tkhk|bak_|usys|fs|dt|tmp|bs|bcs)'
           ) THEN 'excluded'
           WHEN c.hops = 0 THEN 'seed'
           ELSE 'linked'
       END AS reason,
       reason IN ('extra', 'seed', 'linked') AS in_entities
FROM cat_tables t LEFT JOIN ${fk_closure} c ON c.db_name = t.db_name AND c.table_name = lower(t.table_name)
