-- uses: exact_facts
SELECT 2022 AS data_year, paid::DOUBLE AS ytd_payment, paid_before::DOUBLE AS prior_year_payment,
       (paid - paid_before) / nullif(paid_before, 0) AS yoy_growth, total_providers,
       served::DOUBLE AS total_services, paid / nullif(served, 0) AS avg_cost_per_claim
FROM (
    SELECT sum(payment) AS paid, sum(services) AS served,
           count(DISTINCT provider_npi) AS total_providers,
           (SELECT sum(payment) FROM exact_facts WHERE data_year = 2021) AS paid_before
    FROM exact_facts
    WHERE data_year = 2022
)
