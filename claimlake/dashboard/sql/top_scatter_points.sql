-- uses: provider_facts
SELECT row_number() OVER (ORDER BY sum(payment) DESC NULLS LAST, provider_npi, hcpcs_code)::INT
           AS payment_rank,
       provider_npi, hcpcs_code, provider_name, specialty, city, state_abbr,
       sum(payment)::DOUBLE AS total_medicare_payment, sum(services)::DOUBLE AS total_services,
       sum(payment) / nullif(sum(services), 0) AS avg_cost_per_claim
FROM provider_facts
GROUP BY 2, 3, 4, 5, 6, 7
QUALIFY payment_rank <= 10000
