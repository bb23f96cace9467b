-- uses: dim_providers
SELECT rndrng_npi AS provider_npi, hcpcs_cd AS hcpcs_code, place_of_srvc AS place_of_service,
       data_year, tot_srvcs::DOUBLE AS total_services, state_abbr AS latest_state, state_in_year
FROM raw_claims
LEFT JOIN (
    SELECT rndrng_npi, data_year,
           last(rndrng_prvdr_state_abrvtn ORDER BY load_date) AS state_in_year
    FROM raw_providers
    GROUP BY ALL
) USING (rndrng_npi, data_year)
LEFT JOIN dim_providers p ON p.provider_npi = rndrng_npi
