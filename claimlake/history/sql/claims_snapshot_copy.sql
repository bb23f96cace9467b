-- uses: claim_versions
SELECT if(version = 'now', 'prod', 'before_bad_load') AS source_name, data_year,
       count(*) AS row_count
FROM claim_versions
WHERE version IN ('yesterday', 'now')
GROUP BY ALL
