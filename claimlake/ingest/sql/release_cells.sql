-- uses: release_headers
SELECT file_name, record_no, data_year,
       cells[list_position(names, 'rndrng_npi')] AS rndrng_npi,
       cells[list_position(names, 'rndrng_prvdr_last_org_name')] AS rndrng_prvdr_last_org_name,
       cells[list_position(names, 'rndrng_prvdr_first_name')] AS rndrng_prvdr_first_name,
       cells[list_position(names, 'rndrng_prvdr_mi')] AS rndrng_prvdr_mi,
       cells[list_position(names, 'rndrng_prvdr_crdntls')] AS rndrng_prvdr_crdntls,
       cells[list_position(names, 'rndrng_prvdr_gndr')] AS rndrng_prvdr_gndr,
       cells[list_position(names, 'rndrng_prvdr_ent_cd')] AS rndrng_prvdr_ent_cd,
       cells[list_position(names, 'rndrng_prvdr_st1')] AS rndrng_prvdr_st1,
       cells[list_position(names, 'rndrng_prvdr_st2')] AS rndrng_prvdr_st2,
       cells[list_position(names, 'rndrng_prvdr_city')] AS rndrng_prvdr_city,
       cells[list_position(names, 'rndrng_prvdr_state_abrvtn')] AS rndrng_prvdr_state_abrvtn,
       cells[list_position(names, 'rndrng_prvdr_state_fips')] AS rndrng_prvdr_state_fips,
       cells[list_position(names, 'rndrng_prvdr_zip5')] AS rndrng_prvdr_zip5,
       cells[list_position(names, 'rndrng_prvdr_ruca')] AS rndrng_prvdr_ruca,
       cells[list_position(names, 'rndrng_prvdr_ruca_desc')] AS rndrng_prvdr_ruca_desc,
       cells[list_position(names, 'rndrng_prvdr_cntry')] AS rndrng_prvdr_cntry,
       cells[list_position(names, 'rndrng_prvdr_type')] AS rndrng_prvdr_type,
       cells[list_position(names, 'rndrng_prvdr_mdcr_prtcptg_ind')]
           AS rndrng_prvdr_mdcr_prtcptg_ind,
       cells[list_position(names, 'hcpcs_cd')] AS hcpcs_cd,
       cells[list_position(names, 'hcpcs_desc')] AS hcpcs_desc,
       cells[list_position(names, 'hcpcs_drug_ind')] AS hcpcs_drug_ind,
       cells[list_position(names, 'place_of_srvc')] AS place_of_srvc,
       cells[list_position(names, 'tot_benes')] AS tot_benes,
       cells[list_position(names, 'tot_srvcs')] AS tot_srvcs,
       cells[list_position(names, 'tot_bene_day_srvcs')] AS tot_bene_day_srvcs,
       cells[list_position(names, 'avg_sbmtd_chrg')] AS avg_sbmtd_chrg,
       cells[list_position(names, 'avg_mdcr_alowd_amt')] AS avg_mdcr_alowd_amt,
       cells[list_position(names, 'avg_mdcr_pymt_amt')] AS avg_mdcr_pymt_amt,
       cells[list_position(names, 'avg_mdcr_stdzd_amt')] AS avg_mdcr_stdzd_amt
FROM (
    SELECT *, [nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
               FOR cell IN regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
              ] AS cells
    FROM release_records
    JOIN release_headers USING (file_name)
    WHERE record_no > header_no AND regexp_matches(record_text, '\S')
)
