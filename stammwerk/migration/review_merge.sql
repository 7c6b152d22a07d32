WITH valid AS (
    SELECT DISTINCT *, lower(trim(migrieren, ${white_space})) AS answer
    FROM review_decisions SEMI JOIN artikel USING (mandant, artikelnummer)
    WHERE decided_at IS NOT NULL AND answer IN ('ja', 'nein')
)
SELECT mandant, artikelnummer, if(answer = 'ja', 'Ja', 'Nein') AS migrieren, decision_id, reviewer, decided_at,
       count(*) OVER article AS decision_count, count(DISTINCT answer) OVER article = 2 AS contested
FROM valid
WINDOW article AS (PARTITION BY mandant, artikelnummer)
QUALIFY row_number() OVER (PARTITION BY mandant, artikelnummer ORDER BY decided_at DESC, decision_id DESC) = 1
