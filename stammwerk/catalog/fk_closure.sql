WITH RECURSIVE
pairs AS (
    SELECT db_name, lower(parent_table) AS a, lower(ref_table) AS b
    FROM ${foreign_key_pairs}
    WHERE db_name = ref_db_name
),
links AS MATERIALIZED (SELECT db_name, a, b FROM pairs UNION SELECT db_name, b, a FROM pairs),
reached (db_name, table_name, hops) USING KEY (db_name, table_name) AS (
    SELECT DISTINCT db_name, lower(table_name), 0
    FROM cat_tables
    WHERE regexp_matches(
        lower(table_name),
        'artikel|produkt|material|stueck|stück|bom|lieferant|kunde|adresse|warengr|preis|lager|einheit'
    )
    UNION ALL
    SELECT DISTINCT l.db_name, l.b, r.hops + 1
    FROM reached r
    JOIN links l ON l.db_name = r.db_name AND l.a = r.table_name
    ANTI JOIN recurring.reached seen ON seen.db_name = l.db_name AND seen.table_name = l.b
)
SELECT db_name, table_name, hops FROM reached
