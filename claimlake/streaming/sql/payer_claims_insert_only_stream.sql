SELECT DISTINCT ON (claim_id)
       claim_id, member_id, provider_npi, service_date, icd10_primary,
       COLUMNS('(.*_amount)')::DOUBLE AS '\1', claim_status, source_file_name, loaded_at
FROM payer_claims
ORDER BY feed_row_id
