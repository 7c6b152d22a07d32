WITH uses (spelling, role) AS (
    SELECT basismengeneinheit, 'base' FROM artikel
    UNION ALL SELECT verkaufsmengeneinheit, 'sales' FROM artikel
    UNION ALL SELECT lagermengeneinheit, 'stock' FROM artikel
    UNION ALL SELECT einkaufsmengeneinheit, 'purchase' FROM artikellieferant
),
counted AS (
    SELECT spelling, rtrim(lower(trim(spelling, ${white_space})), '.') AS unit_key, count(*) AS total,
           count(*) FILTER (role = 'base') AS base_uses, count(*) FILTER (role = 'sales') AS sales_uses,
           count(*) FILTER (role = 'stock') AS stock_uses, count(*) FILTER (role = 'purchase') AS purchase_uses
    FROM uses
    WHERE trim(spelling, ${white_space}) <> ''
    GROUP BY spelling
)
SELECT spelling, unit_key,
       first_value(spelling) OVER (PARTITION BY unit_key ORDER BY total DESC, spelling) AS standard_spelling,
       base_uses, sales_uses, stock_uses, purchase_uses
FROM counted
