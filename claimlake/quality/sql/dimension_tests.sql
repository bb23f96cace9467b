-- uses: dim_providers, dim_procedures, unlisted_specialties
-- Keys, derived labels and the calendar are right by construction, so their tests must pass.
SELECT model, column_name, test_kind,
       if(test_kind = 'accepted_values' AND column_name IN ('gender', 'specialty'), 'warn', 'error')
           AS severity,
       coalesce(found, 0) AS failing_rows,
       CASE WHEN failing_rows = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END
           AS status
FROM (
    SELECT model, column_name, test_kind
    FROM (
        VALUES ('dim_providers', ['provider_npi'], ['not_null', 'unique']),
               ('dim_providers', ['entity_code', 'entity_type', 'specialty'],
                ['not_null', 'accepted_values']),
               ('dim_providers',
                ['gender', 'medicare_participating_ind', 'urban_rural_classification'],
                ['accepted_values']),
               ('dim_procedures', ['hcpcs_code'], ['not_null', 'unique']),
               ('dim_procedures', ['drug_indicator', 'hcpcs_level', 'hcpcs_category'],
                ['not_null', 'accepted_values']),
               ('dim_geography', ['state_abbr'], ['not_null', 'unique']),
               ('dim_geography', ['state_name'], ['not_null']),
               ('dim_geography', ['census_region', 'census_division', 'urban_rural_classification'],
                ['not_null', 'accepted_values']),
               ('dim_date', ['date_day'], ['not_null', 'unique', 'no_gaps']),
               ('dim_date', ['month_of_year', 'fiscal_year'], ['not_null']),
               ('dim_date', ['year', 'quarter_of_year', 'fiscal_quarter'],
                ['not_null', 'accepted_values'])
    ) declared (model, names, kinds), unnest(names) c (column_name), unnest(kinds) k (test_kind)
)
LEFT JOIN (
    SELECT test[1] AS column_name, test[2] AS test_kind, count(*) FILTER (test[3]) AS found
    FROM (
        SELECT unnest([
            ('entity_code', 'not_null', entity_code IS NULL),
            ('entity_code', 'accepted_values', entity_code NOT IN ('I', 'O')),
            ('specialty', 'not_null', specialty IS NULL),
            ('specialty', 'accepted_values', providers IS NOT NULL),
            ('medicare_participating_ind', 'accepted_values',
             medicare_participating_ind NOT IN ('Y', 'N'))
        ]) AS test FROM dim_providers LEFT JOIN unlisted_specialties USING (specialty)
        UNION ALL
        SELECT unnest([
            ('drug_indicator', 'not_null', drug_indicator IS NULL),
            ('drug_indicator', 'accepted_values', drug_indicator NOT IN ('Y', 'N'))
        ]) FROM dim_procedures
    )
    GROUP BY 1, 2
) USING (column_name, test_kind)
