-- uses: dim_date, payer_claims_merge_stream
SELECT dim_date.*, count(claim_id) AS claims, sum(paid_amount::DECIMAL(12, 2))::DOUBLE AS paid
FROM dim_date
LEFT JOIN payer_claims_merge_stream ON service_date = date_day
GROUP BY ALL
