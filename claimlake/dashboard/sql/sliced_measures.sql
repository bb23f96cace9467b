-- uses: provider_facts
SELECT data_year, specialty, census_region, sum(payment)::DOUBLE AS total_medicare_payment,
       sum(services)::DOUBLE AS total_services, sum(beneficiaries)::BIGINT AS beneficiary_count,
       count(DISTINCT provider_npi) AS total_providers,
       sum(payment) / nullif(sum(services), 0) AS avg_cost_per_claim
FROM provider_facts
WHERE data_year IN (2021, 2022)
  AND specialty IN ('Cardiology', 'Internal Medicine', 'Family Practice')
  AND census_region IN ('Northeast', 'South')
  AND entity_type = 'Individual'
  AND urban_rural_classification IN ('Metropolitan', 'Micropolitan')
GROUP BY ALL
