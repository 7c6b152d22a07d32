WITH terms AS (
    SELECT DISTINCT t.*,
           CASE WHEN coalesce(trim(lieferant, ${white_space}), '') = '' THEN 'no_supplier'
                WHEN coalesce(einzelpreis, 0) <= 0 THEN 'no_price'
                WHEN rabattsatz < 0 OR rabattsatz >= 100 THEN 'bad_discount'
                WHEN p.status = 'held' THEN 'held_product' END AS defect
    FROM artikellieferant t JOIN ${product_import} p USING (mandant, artikelnummer)
)
SELECT * EXCLUDE (defect),
       coalesce(defect, if(count(*) OVER same_key > 1, 'conflicting_terms', 'ready')) AS status
FROM terms
WINDOW same_key AS (PARTITION BY defect, mandant, artikelnummer, lieferant, mindestbestellmenge, einkaufsmengeneinheit)
