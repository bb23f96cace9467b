-- uses: provider_facts, dim_procedures
SELECT specialty, hcpcs_category, hcpcs_description, census_region,
       sum(payment)::DOUBLE AS total_medicare_payment, sum(services)::DOUBLE AS total_services,
       count(DISTINCT provider_npi) AS total_providers,
       rank() OVER (ORDER BY sum(payment) DESC NULLS LAST) AS payment_rank
FROM provider_facts
JOIN dim_procedures USING (hcpcs_code)
SEMI JOIN dim_geography USING (state_abbr)
GROUP BY 1, 2, 3, 4
