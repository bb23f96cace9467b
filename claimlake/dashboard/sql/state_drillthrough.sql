-- uses: provider_facts
SELECT provider_npi, provider_name, specialty, city, sum(services)::DOUBLE AS total_services,
       sum(payment)::DOUBLE AS total_medicare_payment,
       sum(payment) / nullif(sum(services), 0) AS avg_cost_per_claim
FROM provider_facts
WHERE state_abbr = 'CA'
GROUP BY ALL
