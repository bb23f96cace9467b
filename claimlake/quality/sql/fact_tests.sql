-- uses: provider_facts
SELECT 'fct_claims' AS model, test[1] AS column_name, test[2] AS test_kind,
       if(test[2] = 'relationships', 'warn', 'error') AS severity,
       count(*) FILTER (test[3]) AS failing_rows,
       CASE WHEN failing_rows = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END
           AS status
FROM (
    SELECT unnest([
        ('claim_key', 'not_null', claim_key IS NULL),
        ('provider_npi', 'not_null', provider_npi IS NULL),
        ('hcpcs_code', 'not_null', hcpcs_code IS NULL),
        ('data_year', 'not_null', data_year IS NULL),
        ('total_services', 'not_null', services IS NULL),
        ('beneficiary_count', 'not_null', beneficiaries IS NULL),
        ('claim_key', 'unique', holders > 1),
        ('provider_npi', 'relationships', NOT known_provider),
        ('hcpcs_code', 'relationships', NOT known_code),
        ('state_abbr', 'relationships', state_abbr = ''),
        ('*', 'no_negative_amounts',
         least(avg_charge, avg_payment, charges, allowed, payment, standardized) < 0)
    ]) AS test
    FROM (
        SELECT *, count(*) OVER (PARTITION BY claim_key) AS holders,
               provider_npi IN (SELECT rndrng_npi FROM raw_providers) AS known_provider,
               hcpcs_code IN (SELECT hcpcs_cd FROM raw_procedures) AS known_code
        FROM provider_facts
    )
)
GROUP BY 2, 3, 4
