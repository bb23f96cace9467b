-- uses: stg_providers
SELECT DISTINCT ON (provider_npi)
       provider_npi,
       if(entity_code = 'I',
          trim(concat(last_org_name, ', ', first_name, ' ', middle_initial), ' '),
          concat(last_org_name)) AS provider_name,
       last_org_name, first_name, middle_initial, credentials, NULL::TEXT AS gender, entity_code,
       coalesce(MAP {'I': 'Individual', 'O': 'Organization'}[entity_code], 'Unknown')
           AS entity_type,
       medicare_participating_ind, specialty, address_line_1, address_line_2, city, state_abbr,
       state_fips, zip5, country, ruca_code, ruca_description,
       coalesce(area.label, 'Unknown') AS urban_rural_classification,
       data_year AS source_data_year, _loaded_at
FROM stg_providers
LEFT JOIN (
    VALUES ('Metropolitan', 1, 3), ('Micropolitan', 4, 6), ('Small Town', 7, 9), ('Rural', 10, 1000)
) area (label, low, high) ON ruca_code BETWEEN low AND high
ORDER BY provider_npi, data_year DESC, _source_load_date DESC
