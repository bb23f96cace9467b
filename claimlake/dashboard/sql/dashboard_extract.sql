-- uses: provider_facts, dim_procedures
SELECT claim_key, provider_npi, hcpcs_code, state_abbr, data_year,
       make_date(data_year, 1, 1) AS date_key,
       if(data_year BETWEEN 2019 AND 2024, data_year, NULL) AS fiscal_year,
       provider_name, specialty, entity_type, hcpcs_description, hcpcs_category, census_region,
       services::DOUBLE AS total_services, beneficiaries AS beneficiary_count,
       payment::DOUBLE AS total_medicare_payment
FROM provider_facts
LEFT JOIN dim_procedures USING (hcpcs_code)
