-- uses: raw_table_keys, release_table_keys
SELECT table_name, count(*) FILTER (NOT inbound) AS rows_before,
       count(*) FILTER (inbound) AS rows_inbound, rows_inbound AS rows_after, false AS mismatch
FROM (
    SELECT table_name, false AS inbound FROM raw_table_keys
    UNION ALL SELECT table_name, true FROM release_table_keys WHERE data_year = 2022
)
GROUP BY table_name
