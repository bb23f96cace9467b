-- uses: provider_facts
FROM provider_facts
WHERE EXISTS (FROM user_region_mapping
              WHERE lower(user_principal_name) = 'analyst001@claims.example'
                AND allowed_region IN ('ALL', census_region))
  AND EXISTS (FROM user_facility_mapping
              WHERE lower(user_principal_name) = 'analyst001@claims.example'
                AND allowed_entity_type IN ('ALL', entity_type))
