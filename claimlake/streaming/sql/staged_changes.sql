-- The changes that a merge acts on, under the staging names and numbered within their key.
SELECT (rndrng_npi, hcpcs_cd, place_of_srvc, data_year) AS key, change_action, is_update,
       row_number() OVER (PARTITION BY key ORDER BY change_id) AS step,
       {'provider_npi': rndrng_npi, 'hcpcs_code': hcpcs_cd, 'place_of_service': place_of_srvc,
        'data_year': data_year, 'beneficiary_count': tot_benes::BIGINT,
        'total_services': tot_srvcs::DOUBLE, 'beneficiary_day_svcs': tot_bene_day_srvcs::DOUBLE,
        'avg_submitted_charge': avg_sbmtd_chrg::DOUBLE,
        'avg_medicare_allowed': avg_mdcr_alowd_amt::DOUBLE,
        'avg_medicare_payment': avg_mdcr_pymt_amt::DOUBLE,
        'avg_medicare_stdz': avg_mdcr_stdzd_amt::DOUBLE, 'load_date': load_date} AS claim
FROM claim_changes
WHERE change_action = 'INSERT' OR (change_action = 'DELETE' AND NOT is_update)
