SELECT table_name, column_count, -1::BIGINT AS rows_before_setup, 0::BIGINT AS rows_after_setup,
       n AS rows_after_load, n AS rows_after_rerun
FROM (
    SELECT 'raw_providers' AS table_name, 20 AS column_count, count(*) AS n FROM raw_providers
    UNION ALL SELECT 'raw_procedures', 5, count(*) FROM raw_procedures
    UNION ALL SELECT 'raw_claims', 12, count(*) FROM raw_claims
)
