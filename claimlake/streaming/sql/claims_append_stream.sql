SELECT change_id, row_id, rndrng_npi, hcpcs_cd, place_of_srvc, tot_benes::BIGINT AS tot_benes,
       COLUMNS('^(avg_.*|tot_.*srvcs)$')::DOUBLE AS '\1', load_date, data_year
FROM claim_changes
WHERE change_action = 'INSERT' AND NOT is_update
