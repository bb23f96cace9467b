-- uses: raw_table_keys, release_table_keys
SELECT table_name, data_year, count(*) FILTER (NOT appended) AS rows_before,
       count(*) FILTER (appended) AS rows_appended, count(*) AS rows_after
FROM (
    SELECT *, false AS appended FROM raw_table_keys
    UNION ALL
    SELECT *, true
    FROM release_table_keys ANTI JOIN raw_table_keys USING (table_name, data_year, key)
)
GROUP BY ALL
