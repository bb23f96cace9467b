-- uses: reported_claim_versions
WITH earlier AS (SELECT * EXCLUDE (version) FROM reported_claim_versions WHERE version = 'base'),
     later AS (SELECT * EXCLUDE (version) FROM reported_claim_versions WHERE version = 'now')
SELECT change_action,
       list_sort(list(change_action) OVER same_key) = ['DELETE', 'INSERT'] AS is_update,
       * EXCLUDE (change_action)
FROM (
    SELECT 'DELETE' AS change_action, * FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT 'INSERT', * FROM (FROM later EXCEPT ALL FROM earlier)
)
WINDOW same_key AS (PARTITION BY rndrng_npi, hcpcs_cd, place_of_srvc, data_year)
