-- uses: stg_claims, stg_providers, stg_procedures
SELECT model, test[1] AS column_name, test[2] AS test_kind, 'error' AS severity,
       count(*) FILTER (test[3]) AS failing_rows, if(failing_rows = 0, 'pass', 'fail') AS status
FROM (
    SELECT 'stg_claims' AS model, unnest([
        ('provider_npi', 'not_null', provider_npi IS NULL),
        ('hcpcs_code', 'not_null', hcpcs_code IS NULL),
        ('place_of_service', 'not_null', place_of_service IS NULL),
        ('beneficiary_count', 'not_null', beneficiary_count IS NULL),
        ('total_services', 'not_null', total_services IS NULL),
        ('data_year', 'not_null', data_year IS NULL),
        ('place_of_service', 'accepted_values', place_of_service NOT IN ('F', 'O'))
    ]) AS test FROM stg_claims
    UNION ALL
    SELECT 'stg_providers', unnest([
        ('provider_npi', 'not_null', provider_npi IS NULL),
        ('entity_code', 'not_null', entity_code IS NULL),
        ('specialty', 'not_null', specialty IS NULL),
        ('data_year', 'not_null', data_year IS NULL),
        ('entity_code', 'accepted_values', entity_code NOT IN ('I', 'O')),
        ('medicare_participating_ind', 'accepted_values',
         medicare_participating_ind NOT IN ('Y', 'N'))
    ]) FROM stg_providers
    UNION ALL
    SELECT 'stg_procedures', unnest([
        ('hcpcs_code', 'not_null', hcpcs_code IS NULL),
        ('drug_indicator', 'not_null', drug_indicator IS NULL),
        ('data_year', 'not_null', data_year IS NULL),
        ('drug_indicator', 'accepted_values', drug_indicator NOT IN ('Y', 'N'))
    ]) FROM stg_procedures
)
GROUP BY 1, 2, 3
