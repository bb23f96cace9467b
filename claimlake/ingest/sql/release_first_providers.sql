-- uses: typed_release
SELECT * REPLACE (rndrng_prvdr_ruca::DOUBLE AS rndrng_prvdr_ruca)
FROM (
    SELECT DISTINCT ON (rndrng_npi, data_year) COLUMNS('^rndrng_'), load_date, data_year
    FROM typed_release
    ORDER BY file_name, record_no
)
