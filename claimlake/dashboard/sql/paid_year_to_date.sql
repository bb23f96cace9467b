-- uses: payer_claims_merge_stream
SELECT provider_npi, service_date, amount::DOUBLE AS paid,
       sum(amount) OVER (PARTITION BY provider_npi, year(service_date)
                         ORDER BY service_date)::DOUBLE
           AS ytd_paid,
       fiscal_year,
       sum(amount) OVER (PARTITION BY provider_npi, fiscal_year ORDER BY service_date)::DOUBLE
           AS fiscal_ytd_paid
FROM (
    SELECT provider_npi, service_date, sum(paid_amount::DECIMAL(12, 2)) AS amount,
           (year(service_date) + month(service_date) // 10)::INT AS fiscal_year
    FROM payer_claims_merge_stream
    WHERE service_date IS NOT NULL
    GROUP BY ALL
)
