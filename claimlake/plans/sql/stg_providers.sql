SELECT rndrng_npi AS provider_npi,
       * EXCLUDE (rndrng_npi, gndr) RENAME (
           mi AS middle_initial, crdntls AS credentials, ent_cd AS entity_code,
           st1 AS address_line_1, st2 AS address_line_2, state_abrvtn AS state_abbr,
           ruca AS ruca_code, ruca_desc AS ruca_description, cntry AS country, type AS specialty,
           mdcr_prtcptg_ind AS medicare_participating_ind, load_date AS _source_load_date),
       TIMESTAMP '2024-01-20' AS _loaded_at
FROM (
    SELECT rndrng_npi, COLUMNS('rndrng_prvdr_(.*)') AS '\1', data_year, load_date
    FROM (SELECT * REPLACE (rndrng_prvdr_ruca::DOUBLE AS rndrng_prvdr_ruca) FROM raw_providers)
)
