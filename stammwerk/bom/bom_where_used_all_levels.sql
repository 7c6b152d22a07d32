WITH above AS (FROM ${bom_reach} WHERE a <> b),
used AS (SELECT DISTINCT mandant, b AS a, true AS is_used FROM above)
SELECT mandant, b AS element, count(*) FILTER (depth = 1) AS direct_assemblies, count(*) AS all_assemblies,
       count(*) FILTER (is_used IS NULL) AS end_products
FROM above LEFT JOIN used USING (mandant, a)
GROUP BY ALL
