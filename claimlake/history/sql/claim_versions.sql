-- uses: claim_entries
-- The claims table in four versions, one row per copy.
SELECT version, unnest(claim)
FROM (
    SELECT version, claim, unnest(range(sum(copies)::BIGINT))
    FROM claim_entries
    JOIN (
        VALUES ('base', TIMESTAMP '-infinity'), ('restore_point', TIMESTAMP '2024-01-15 01:57:00'),
               ('yesterday', TIMESTAMP '2024-01-19'), ('now', TIMESTAMP '2024-01-20')
    ) versions (version, moment) ON committed_at <= moment
    GROUP BY version, claim
)
