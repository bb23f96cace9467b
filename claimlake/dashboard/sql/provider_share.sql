-- uses: provider_facts
SELECT provider_npi, hcpcs_code, data_year, state_abbr, payment::DOUBLE AS total_medicare_payment,
       sum(payment) OVER (PARTITION BY hcpcs_code, state_abbr, data_year)::DOUBLE
           AS all_providers_payment,
       payment / nullif(all_providers_payment, 0) AS provider_share
FROM provider_facts
