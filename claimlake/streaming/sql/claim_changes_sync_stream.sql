-- uses: staged_changes
-- Replays the changes of every key one at a time, starting from no row.
WITH RECURSIVE replay (key, step, held) AS (
    SELECT DISTINCT key, 0::BIGINT, if(false, claim, NULL)
    FROM staged_changes
    WHERE claim.place_of_service IS NOT NULL
    UNION ALL
    SELECT c.key, c.step,
           CASE WHEN change_action = 'DELETE' THEN NULL
                WHEN is_update OR held IS NULL THEN claim
                ELSE held END
    FROM replay r
    JOIN staged_changes c ON c.key = r.key AND c.step = r.step + 1
)
SELECT unnest(held)
FROM (SELECT DISTINCT ON (key) held FROM replay ORDER BY step DESC)
WHERE held IS NOT NULL
UNION ALL
SELECT unnest(claim)
FROM staged_changes
WHERE change_action = 'INSERT' AND claim.place_of_service IS NULL
