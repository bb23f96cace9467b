-- Every raw claim row with each row check; `fails` is null where the check skips the row.
FROM (
    SELECT *, rndrng_npi IS NULL AS npi_not_null, hcpcs_cd IS NULL AS code_not_null,
           place_of_srvc IS NULL AS place_not_null, tot_srvcs IS NULL AS services_not_null,
           place_of_srvc NOT IN ('F', 'O') AS place_in_set,
           avg_mdcr_pymt_amt < 0 OR avg_mdcr_pymt_amt > 500000 AS payment_in_range
    FROM raw_claims
) UNPIVOT INCLUDE NULLS (fails FOR check_name IN (
    npi_not_null, code_not_null, place_not_null, services_not_null, place_in_set, payment_in_range))
