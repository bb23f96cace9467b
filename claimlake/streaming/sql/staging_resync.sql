-- uses: claim_changes_merge, claim_entries
WITH source AS (
    SELECT unnest(claim), greatest(sum(copies), 0) AS copies FROM claim_entries GROUP BY claim
), both_sides AS (
    SELECT *, 0 AS in_source, 1 AS in_staging FROM claim_changes_merge
    UNION ALL
    SELECT rndrng_npi, hcpcs_cd, place_of_srvc, data_year, COLUMNS('^(tot|avg)_'), load_date,
           copies, 0
    FROM source
), per_row AS (
    SELECT * EXCLUDE (in_source, in_staging), sum(in_source) AS wanted, sum(in_staging) AS held
    FROM both_sides
    GROUP BY ALL
)
SELECT provider_npi, hcpcs_code, place_of_service, data_year, sum(wanted)::BIGINT AS source_rows,
       sum(held)::BIGINT AS staging_rows, sum(greatest(wanted - held, 0))::BIGINT AS missing_rows,
       sum(greatest(held - wanted, 0))::BIGINT AS surplus_rows
FROM per_row
GROUP BY ALL
HAVING missing_rows + surplus_rows > 0
