SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS feed_rows,
       count(DISTINCT claim_id) AS claims, count(DISTINCT source_file_name) AS source_files,
       sum(billed_amount)::DOUBLE AS billed_total
FROM payer_claims
WHERE loaded_at IS NOT NULL
GROUP BY ALL
