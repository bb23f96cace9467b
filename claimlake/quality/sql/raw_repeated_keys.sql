SELECT 'raw_claims' AS table_name, rndrng_npi, hcpcs_cd, place_of_srvc, data_year,
       count(*) AS row_count, count(DISTINCT c) AS distinct_rows
FROM raw_claims c GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_providers', rndrng_npi, NULL, NULL, data_year, count(*), count(DISTINCT p)
FROM raw_providers p GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'raw_procedures', NULL, hcpcs_cd, NULL, data_year, count(*), count(DISTINCT p)
FROM raw_procedures p GROUP BY ALL HAVING count(*) > 1
