-- uses: claim_checks
SELECT check_name, rndrng_npi, hcpcs_cd, data_year, place_of_srvc, tot_srvcs::DOUBLE AS tot_srvcs,
       avg_mdcr_pymt_amt::DOUBLE AS avg_mdcr_pymt_amt
FROM claim_checks
WHERE fails
