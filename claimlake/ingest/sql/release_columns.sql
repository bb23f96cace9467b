SELECT unnest([
    'rndrng_npi', 'rndrng_prvdr_last_org_name', 'rndrng_prvdr_first_name', 'rndrng_prvdr_mi',
    'rndrng_prvdr_crdntls', 'rndrng_prvdr_gndr', 'rndrng_prvdr_ent_cd', 'rndrng_prvdr_st1',
    'rndrng_prvdr_st2', 'rndrng_prvdr_city', 'rndrng_prvdr_state_abrvtn', 'rndrng_prvdr_state_fips',
    'rndrng_prvdr_zip5', 'rndrng_prvdr_ruca', 'rndrng_prvdr_ruca_desc', 'rndrng_prvdr_cntry',
    'rndrng_prvdr_type', 'rndrng_prvdr_mdcr_prtcptg_ind', 'hcpcs_cd', 'hcpcs_desc',
    'hcpcs_drug_ind', 'place_of_srvc', 'tot_benes', 'tot_srvcs', 'tot_bene_day_srvcs',
    'avg_sbmtd_chrg', 'avg_mdcr_alowd_amt', 'avg_mdcr_pymt_amt', 'avg_mdcr_stdzd_amt'
]) AS column_name
