-- uses: reload_differences
FROM reload_differences WHERE data_year = 2022
