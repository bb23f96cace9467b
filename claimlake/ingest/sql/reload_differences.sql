-- uses: release_typed_claims
-- What reloading every delivered year changes. Copies of a row pair up, earliest loaded first.
WITH sides AS (
    SELECT 'DELETE' AS change_action, rndrng_npi, hcpcs_cd, place_of_srvc,
           tot_benes::BIGINT AS tot_benes, COLUMNS('^(avg_.*|tot_.*srvcs)$')::DOUBLE AS '\1',
           load_date, data_year
    FROM raw_claims SEMI JOIN release_typed_claims USING (data_year)
    UNION ALL
    SELECT 'INSERT', * FROM release_typed_claims
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY change_action, content ORDER BY load_date) AS copy_no
    FROM (SELECT *, row(*COLUMNS(* EXCLUDE (change_action, load_date))) AS content FROM sides)
), unpaired AS (
    SELECT * EXCLUDE (content, copy_no) FROM numbered
    QUALIFY count(*) OVER (PARTITION BY content, copy_no) = 1
)
SELECT change_action,
       list_sort(list(change_action) OVER same_key) = ['DELETE', 'INSERT'] AS is_update,
       * EXCLUDE (change_action)
FROM unpaired
WINDOW same_key AS (PARTITION BY rndrng_npi, hcpcs_cd, place_of_srvc, data_year)
