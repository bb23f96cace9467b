-- uses: release_first_providers
FROM release_first_providers
UNION ALL BY NAME
FROM raw_providers ANTI JOIN release_first_providers USING (data_year)
