-- uses: mart_min_rows_gate
SELECT mart AS model, 'marts' AS layer, 'table' AS materialization, row_count
FROM mart_min_rows_gate
UNION ALL SELECT 'stg_claims', 'staging', 'view', count(*) FROM raw_claims
UNION ALL SELECT 'stg_providers', 'staging', 'view', count(*) FROM raw_providers
UNION ALL SELECT 'stg_procedures', 'staging', 'view', count(*) FROM raw_procedures
