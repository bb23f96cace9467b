-- uses: exact_facts
WITH yearly AS (SELECT provider_npi, data_year, sum(payment) AS paid FROM exact_facts GROUP BY ALL)
SELECT y.provider_npi, y.data_year, y.paid::DOUBLE AS total_medicare_payment,
       p.paid::DOUBLE AS prior_year_payment, (y.paid - p.paid) / nullif(p.paid, 0) AS yoy_growth
FROM yearly y
LEFT JOIN yearly p ON p.provider_npi = y.provider_npi AND p.data_year = y.data_year - 1
