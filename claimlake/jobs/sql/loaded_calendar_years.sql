SELECT least(min(data_year), 2019) AS first_year, greatest(max(data_year), 2024) AS last_year
FROM raw_claims
WHERE data_year BETWEEN 1900 AND 2100
