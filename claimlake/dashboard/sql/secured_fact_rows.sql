-- uses: visible_facts
SELECT provider_npi, hcpcs_code, data_year, census_region, entity_type,
       payment::DOUBLE AS total_medicare_payment
FROM visible_facts
