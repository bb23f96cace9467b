SELECT rndrng_npi AS provider_npi, hcpcs_cd AS hcpcs_code, place_of_srvc AS place_of_service,
       tot_benes::BIGINT AS beneficiary_count, tot_srvcs::DOUBLE AS total_services,
       tot_bene_day_srvcs::DOUBLE AS beneficiary_day_services,
       avg_sbmtd_chrg::DOUBLE AS avg_submitted_charge,
       avg_mdcr_alowd_amt::DOUBLE AS avg_medicare_allowed_amount,
       avg_mdcr_pymt_amt::DOUBLE AS avg_medicare_payment,
       avg_mdcr_stdzd_amt::DOUBLE AS avg_medicare_standardized_amount,
       data_year, load_date AS _source_load_date, TIMESTAMP '2024-01-20' AS _loaded_at
FROM raw_claims
