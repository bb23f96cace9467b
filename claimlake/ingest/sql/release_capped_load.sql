-- uses: release_cells
SELECT row_number() OVER (ORDER BY file_name, record_no) AS row_no,
       ceil(row_no / 50000)::INT AS chunk_no, rndrng_npi, hcpcs_cd, place_of_srvc
FROM release_cells
WHERE data_year = 2022
QUALIFY chunk_no <= 20
