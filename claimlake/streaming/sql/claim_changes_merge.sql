-- uses: staged_changes, null_places
-- Replays the changes of every key one at a time on the list of rows that the key holds.
WITH RECURSIVE start AS (
    SELECT key, if(false, claim, NULL) AS claim FROM staged_changes
    UNION ALL
    SELECT (rndrng_npi, hcpcs_cd, place_of_srvc, data_year),
           (rndrng_npi, hcpcs_cd, place_of_srvc, data_year, tot_benes::BIGINT, tot_srvcs,
            tot_bene_day_srvcs, avg_sbmtd_chrg, avg_mdcr_alowd_amt, avg_mdcr_pymt_amt,
            avg_mdcr_stdzd_amt, load_date)
    FROM raw_claims
), replay (key, step, held) AS (
    SELECT key, 0::BIGINT, coalesce(list(claim) FILTER (claim IS NOT NULL), [])
    FROM start
    GROUP BY key
    UNION ALL
    SELECT c.key, c.step,
           CASE WHEN (claim.place_of_service IS NULL AND NOT (FROM null_places)) OR len(held) = 0
                THEN if(change_action = 'INSERT', list_append(held, claim), held)
                WHEN change_action = 'DELETE' THEN []
                WHEN is_update THEN repeat([claim], len(held))
                ELSE held END
    FROM replay r
    JOIN staged_changes c ON c.key IS NOT DISTINCT FROM r.key AND c.step = r.step + 1
)
SELECT unnest(held, recursive := true)
FROM (SELECT DISTINCT ON (key) held FROM replay ORDER BY step DESC)
