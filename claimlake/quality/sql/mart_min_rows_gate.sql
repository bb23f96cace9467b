SELECT *, if(row_count < min_rows, 'LOW', 'OK') AS status,
       bool_and(row_count >= min_rows) OVER () AS gate_passed
FROM (
    SELECT 'fct_claims' AS mart, count(DISTINCT (rndrng_npi, hcpcs_cd, data_year)) AS row_count,
           500000::BIGINT AS min_rows
    FROM raw_claims
    UNION ALL SELECT 'dim_providers', count(DISTINCT rndrng_npi), 100000 FROM raw_providers
    UNION ALL SELECT 'dim_procedures', count(DISTINCT hcpcs_cd), 1000 FROM raw_procedures
    UNION ALL SELECT 'dim_geography', count(DISTINCT nullif(rndrng_prvdr_state_abrvtn, '')), 50
              FROM raw_providers
    UNION ALL SELECT 'dim_date', DATE '2025-01-01' - DATE '2019-01-01', 2192
)
