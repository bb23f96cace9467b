-- uses: claim_versions
SELECT version, rndrng_npi, hcpcs_cd, place_of_srvc, tot_benes::BIGINT AS tot_benes,
       COLUMNS('^(avg_.*|tot_.*srvcs)$')::DOUBLE AS '\1', load_date, data_year
FROM claim_versions
