-- uses: typed_release
SELECT DISTINCT ON (hcpcs_cd, data_year) hcpcs_cd, hcpcs_desc, hcpcs_drug_ind, load_date, data_year
FROM typed_release
ORDER BY file_name, record_no
