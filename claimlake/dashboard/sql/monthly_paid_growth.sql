-- uses: payer_claims_merge_stream
WITH months AS (
    SELECT date_trunc('month', service_date)::DATE AS month_start, count(*) AS claims,
           sum(paid_amount::DECIMAL(12, 2)) AS amount
    FROM payer_claims_merge_stream
    WHERE service_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.month_start, m.claims, m.amount::DOUBLE AS paid, p.amount::DOUBLE AS prior_month_paid,
       (m.amount - p.amount) / nullif(p.amount, 0) AS mom_growth
FROM months m
LEFT JOIN months p ON p.month_start = m.month_start - INTERVAL 1 MONTH
