-- uses: release_cells, typed_release
SELECT file_name, column_name,
       CASE WHEN written IS NULL AND column_name IN ('rndrng_npi', 'hcpcs_cd') THEN 'missing_key'
            WHEN written IS NOT NULL AND typed IS NULL THEN 'not_a_number'
            WHEN length(written) > MAP {'rndrng_npi': 10, 'hcpcs_cd': 5, 'rndrng_prvdr_zip5': 5,
                                        'hcpcs_desc': 256}[column_name] THEN 'too_long'
       END AS problem,
       count(*) AS cells
FROM (
    FROM release_cells UNPIVOT INCLUDE NULLS (
        written FOR column_name IN (COLUMNS(* EXCLUDE (file_name, record_no, data_year))))
)
LEFT JOIN (
    FROM (
        SELECT file_name, record_no, COLUMNS(* EXCLUDE (file_name, record_no))::TEXT
        FROM typed_release
    ) UNPIVOT (typed FOR column_name IN (COLUMNS(* EXCLUDE (file_name, record_no))))
) USING (file_name, record_no, column_name)
WHERE problem IS NOT NULL
GROUP BY ALL
