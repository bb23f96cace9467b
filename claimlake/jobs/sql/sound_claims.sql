FROM raw_claims
WHERE COLUMNS('^(rndrng_npi|hcpcs_cd|tot_benes|tot_srvcs|data_year)$') IS NOT NULL
  AND place_of_srvc IN ('F', 'O')
  AND least(tot_benes, tot_srvcs, tot_bene_day_srvcs, avg_sbmtd_chrg, avg_mdcr_alowd_amt,
            avg_mdcr_pymt_amt, avg_mdcr_stdzd_amt) >= 0
  AND coalesce(avg_mdcr_pymt_amt, 0) <= 500000
