-- uses: claim_versions
SELECT rndrng_npi, hcpcs_cd, data_year, load_date
FROM claim_versions
GROUP BY ALL
HAVING bool_or(version = 'now') AND NOT bool_or(version = 'yesterday')
