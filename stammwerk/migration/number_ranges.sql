WITH numbers AS (SELECT DISTINCT mandant, trim(artikelnummer, ${white_space}) AS number FROM ${article_keys}),
parts AS (
    SELECT mandant, nullif(regexp_extract(number, '[0-9]+'), '') AS counter,
           coalesce(left(number, strpos(number, counter) - 1), '') AS prefix, coalesce(length(counter), 0)::INT AS width
    FROM numbers
    WHERE number <> ''
)
SELECT mandant, prefix, width, prefix || repeat('#', width) AS number_format, count(*) AS article_count,
       count(DISTINCT counter) AS counters_used, min(counter) AS first_used, max(counter) AS last_used
FROM parts
GROUP BY mandant, prefix, width
