SELECT 2019 AS first_year, 2024 AS last_year
