WITH steps AS ${bom_steps},
counted AS (
    SELECT mandant, a AS stueckliste, count(*) AS components, count(is_assembly) AS subassemblies
    FROM steps LEFT JOIN (SELECT DISTINCT mandant, a AS b, true AS is_assembly FROM steps) USING (mandant, b)
    GROUP BY ALL
),
waves AS (SELECT mandant, assembly AS stueckliste, max(max_depth) AS wave FROM ${bom_explosion} GROUP BY ALL)
SELECT * FROM counted LEFT JOIN waves USING (mandant, stueckliste)
