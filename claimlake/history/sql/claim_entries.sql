-- The base table and its log as one list of rows, each with the copies that it adds and when.
SELECT raw_claims AS claim, 1 AS copies, TIMESTAMP '-infinity' AS committed_at FROM raw_claims
UNION ALL
SELECT (rndrng_npi, hcpcs_cd, place_of_srvc, tot_benes, tot_srvcs, tot_bene_day_srvcs,
        avg_sbmtd_chrg, avg_mdcr_alowd_amt, avg_mdcr_pymt_amt, avg_mdcr_stdzd_amt, load_date,
        data_year),
       if(change_action = 'INSERT', 1, -1), committed_at
FROM claim_changes
WHERE change_action IN ('INSERT', 'DELETE')
