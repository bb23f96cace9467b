-- uses: payer_claims_insert_only_stream
SELECT earliest.* REPLACE (latest.paid_amount::DOUBLE AS paid_amount,
                           latest.claim_status AS claim_status, latest.loaded_at AS loaded_at)
FROM payer_claims_insert_only_stream earliest
JOIN (SELECT DISTINCT ON (claim_id) * FROM payer_claims ORDER BY feed_row_id DESC) latest
    ON latest.claim_id = earliest.claim_id
