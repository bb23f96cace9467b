SELECT 'stg_claims' AS model, count(*) AS delivered FROM raw_claims
UNION ALL SELECT 'stg_providers', count(*) FROM raw_providers
UNION ALL SELECT 'stg_procedures', count(*) FROM raw_procedures
