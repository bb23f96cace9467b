-- uses: typed_release
SELECT COLUMNS('^(rndrng_npi|hcpcs_cd|place_of_srvc|tot_.*|avg_.*|load_date|data_year)$')
FROM typed_release
UNION ALL BY NAME
FROM raw_claims ANTI JOIN typed_release USING (data_year)
