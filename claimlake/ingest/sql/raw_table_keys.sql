-- One row per row of the raw tables, with the key by which a load recognises it.
SELECT 'raw_claims' AS table_name, data_year, NULL AS key FROM raw_claims
UNION ALL SELECT 'raw_providers', data_year, rndrng_npi FROM raw_providers
UNION ALL SELECT 'raw_procedures', data_year, hcpcs_cd FROM raw_procedures
