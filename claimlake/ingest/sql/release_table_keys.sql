-- uses: release_cells
-- One row per row that the releases hold for the raw tables.
SELECT 'raw_claims' AS table_name, data_year, NULL AS key FROM release_cells
UNION ALL SELECT DISTINCT 'raw_providers', data_year, rndrng_npi FROM release_cells
UNION ALL SELECT DISTINCT 'raw_procedures', data_year, hcpcs_cd FROM release_cells
