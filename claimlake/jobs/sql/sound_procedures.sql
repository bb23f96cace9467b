FROM raw_procedures
WHERE hcpcs_cd IS NOT NULL AND data_year IS NOT NULL AND hcpcs_drug_ind IN ('Y', 'N')
