-- uses: exact_facts, dim_providers, dim_geography
-- The exact facts with the attributes of their provider and its state.
SELECT f.*, p.provider_name, p.specialty, p.entity_type, p.city, p.state_abbr,
       p.urban_rural_classification, g.census_region
FROM exact_facts f
LEFT JOIN dim_providers p USING (provider_npi)
LEFT JOIN dim_geography g USING (state_abbr)
