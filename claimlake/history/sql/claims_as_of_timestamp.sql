-- uses: claim_versions
SELECT TIMESTAMP '2024-01-15 01:57:00' AS as_of, count(*) AS row_count,
       max(load_date) AS latest_load_date
FROM claim_versions
WHERE version = 'restore_point'
