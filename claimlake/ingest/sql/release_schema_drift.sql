-- uses: release_headers, release_columns
SELECT DISTINCT file_name, column_name,
       CASE WHEN NOT list_contains(names, column_name) THEN 'missing'
            WHEN column_name IN (FROM release_columns) THEN 'present'
            ELSE 'unexpected' END AS status,
       list_position(names, column_name) AS header_position
FROM (
    SELECT *, unnest(names || (SELECT list(column_name) FROM release_columns)) AS column_name
    FROM release_headers
)
