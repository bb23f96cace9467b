SELECT hcpcs_cd AS hcpcs_code, hcpcs_desc AS hcpcs_description, hcpcs_drug_ind AS drug_indicator,
       data_year, load_date AS _source_load_date, TIMESTAMP '2024-01-20' AS _loaded_at
FROM raw_procedures
