-- uses: release_cells
SELECT * EXCLUDE (record_no) FROM release_cells
