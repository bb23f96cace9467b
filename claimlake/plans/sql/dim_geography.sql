-- uses: census_states
SELECT state_abbr, avg_ruca_code, provider_count, coalesce(state_name, state_abbr) AS state_name,
       coalesce(census_region, 'Territory / Other') AS census_region,
       coalesce(census_division, 'Territory / Other') AS census_division,
       coalesce(['Metropolitan', 'Micropolitan', 'Small Town'][
           1 + (avg_ruca_code >= 4)::INT + (avg_ruca_code >= 7)::INT + (avg_ruca_code >= 10)::INT
       ], 'Rural') AS urban_rural_classification
FROM (
    SELECT rndrng_prvdr_state_abrvtn AS state_abbr, avg(rndrng_prvdr_ruca) AS avg_ruca_code,
           count(*) AS provider_count
    FROM raw_providers
    WHERE length(rndrng_prvdr_state_abrvtn) > 0
    GROUP BY ALL
)
LEFT JOIN census_states USING (state_abbr)
