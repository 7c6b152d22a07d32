WITH RECURSIVE
products AS MATERIALIZED ${product_import},
lines AS MATERIALIZED (
    SELECT l.*, coalesce(l.status = 'ready' AND a.status = 'ready' AND c.status = 'ready', false) AS sound
    FROM ${bom_import} l
    LEFT JOIN products a ON a.mandant = l.mandant AND a.artikelnummer = l.stueckliste
    LEFT JOIN products c ON c.mandant = l.mandant AND c.artikelnummer = l.component
),
leads_to (mandant, origin, reached) AS (
    SELECT mandant, stueckliste, component FROM lines WHERE sound
    UNION
    SELECT r.mandant, origin, component FROM leads_to r JOIN lines l ON l.mandant = r.mandant AND stueckliste = reached
    WHERE sound
),
entries (mandant, load_table, ready, amount) AS (
    SELECT mandant, 'categories', status = 'ready', NULL FROM ${category_import}
    UNION ALL SELECT mandant, 'partners', true, NULL FROM ${supplier_partner_scope} WHERE verdict <> 'drop'
    UNION ALL SELECT mandant, 'products', status = 'ready', NULL FROM products
    UNION ALL
    SELECT mandant, 'default_suppliers', status = 'ready', net_price
    FROM ${preferred_supplier} JOIN products USING (mandant, artikelnummer)
    UNION ALL
    SELECT mandant, 'sales_prices', status = 'ready', einzelpreis
    FROM ${cutover_prices} JOIN products USING (mandant, artikelnummer)
    UNION ALL
    SELECT l.mandant, 'bom_lines', sound AND origin IS NULL, menge
    FROM lines l LEFT JOIN leads_to r ON r.mandant = l.mandant AND origin = component AND reached = stueckliste
),
load_tables (load_order, load_table) AS (
    VALUES (1, 'categories'), (2, 'partners'), (3, 'products'), (4, 'default_suppliers'), (5, 'sales_prices'),
           (6, 'bom_lines')
)
SELECT mandant, load_order, load_table, count(*) FILTER (ready) AS ready_rows, count(*) FILTER (NOT ready) AS held_rows,
       if(load_order > 3, coalesce(sum(amount) FILTER (ready), 0), NULL)::DECIMAL(38, 4) AS control_total
FROM (FROM (SELECT DISTINCT mandant FROM products), load_tables) LEFT JOIN entries USING (mandant, load_table)
GROUP BY mandant, load_order, load_table
