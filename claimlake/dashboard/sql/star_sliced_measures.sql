-- uses: provider_facts, dim_procedures, dim_date
SELECT fiscal_year, census_division, state_name, g.urban_rural_classification AS state_urban_rural,
       f.urban_rural_classification AS provider_urban_rural, hcpcs_category,
       sum(payment)::DOUBLE AS total_medicare_payment, sum(services)::DOUBLE AS total_services,
       sum(beneficiaries)::BIGINT AS beneficiary_count,
       count(DISTINCT provider_npi) AS total_providers,
       sum(payment) / nullif(sum(services), 0) AS avg_cost_per_claim
FROM provider_facts f
JOIN dim_procedures USING (hcpcs_code)
JOIN dim_geography g USING (state_abbr)
JOIN dim_date ON date_day = make_date(data_year, 1, 1)
WHERE fiscal_year IN (2020, 2021, 2022)
  AND census_division IN ('Middle Atlantic', 'South Atlantic', 'Mountain', 'Pacific')
  AND hcpcs_level = 'Level I (CPT)'
  AND entity_type = 'Individual'
GROUP BY ALL
