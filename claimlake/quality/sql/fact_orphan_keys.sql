-- uses: provider_facts
SELECT column_name, orphan_value, count(*) AS fact_rows,
       sum(payment)::DOUBLE AS total_medicare_payment
FROM (
    SELECT 'provider_npi' AS column_name, provider_npi AS orphan_value, payment FROM provider_facts
    WHERE provider_npi NOT IN (SELECT rndrng_npi FROM raw_providers)
    UNION ALL
    SELECT 'hcpcs_code', hcpcs_code, payment FROM provider_facts
    WHERE hcpcs_code NOT IN (SELECT hcpcs_cd FROM raw_procedures)
    UNION ALL
    SELECT 'state_abbr', state_abbr, payment FROM provider_facts WHERE state_abbr = ''
)
GROUP BY ALL
