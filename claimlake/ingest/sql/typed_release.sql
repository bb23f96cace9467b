-- uses: release_cells
SELECT COLUMNS(lambda c: NOT regexp_matches(c, '^(tot|avg)_|_ruca$|^notation$')),
       TRY_CAST(regexp_extract(rndrng_prvdr_ruca, notation) AS DECIMAL(4, 1)) AS rndrng_prvdr_ruca,
       TRY_CAST(regexp_extract(tot_benes, notation) AS DECIMAL(10, 0)) AS tot_benes,
       TRY_CAST(regexp_extract(COLUMNS('^(avg_.*|tot_.*srvcs)$'), notation) AS DECIMAL(12, 2))
           AS '\1',
       DATE '2024-01-20' AS load_date
FROM (SELECT *, '^ *[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)? *$' AS notation FROM release_cells)
