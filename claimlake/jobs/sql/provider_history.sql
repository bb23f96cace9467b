-- uses: stg_providers
WITH yearly AS (
    SELECT DISTINCT ON (provider_npi, data_year) provider_npi, data_year,
           struct_pack(last_org_name, first_name, specialty, address_line_1, city, state_abbr, zip5)
               AS tracked
    FROM stg_providers
    ORDER BY _source_load_date DESC
), starts AS (
    FROM yearly
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY provider_npi ORDER BY data_year)
)
SELECT provider_npi, row_number() OVER by_year::INT AS version_no, data_year AS valid_from_year,
       lead(data_year) OVER by_year AS valid_to_year, valid_to_year IS NULL AS is_current, tracked.*
FROM starts
WINDOW by_year AS (PARTITION BY provider_npi ORDER BY data_year)
