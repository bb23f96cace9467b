-- uses: exact_facts, dim_providers
SELECT claim_key, provider_npi, hcpcs_code, state_abbr, data_year,
       services::DOUBLE AS total_services, beneficiaries AS beneficiary_count,
       day_services::DOUBLE AS total_beneficiary_day_services,
       avg_charge::DOUBLE AS avg_submitted_charge, avg_payment::DOUBLE AS avg_medicare_payment,
       charges::DOUBLE AS total_submitted_charges, allowed::DOUBLE AS total_medicare_allowed,
       payment::DOUBLE AS total_medicare_payment,
       standardized::DOUBLE AS total_medicare_standardized
FROM exact_facts
LEFT JOIN dim_providers USING (provider_npi)
