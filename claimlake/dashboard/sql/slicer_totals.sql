-- uses: provider_facts
SELECT grouping(data_year, specialty, census_region, entity_type)::INT AS all_mask,
       data_year, specialty, census_region, entity_type,
       sum(payment)::DOUBLE AS total_medicare_payment, sum(services)::DOUBLE AS total_services,
       count(DISTINCT provider_npi) AS total_providers
FROM provider_facts
GROUP BY CUBE (data_year, specialty, census_region, entity_type)
HAVING count(*) > 0
