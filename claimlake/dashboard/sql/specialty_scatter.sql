-- uses: provider_facts
SELECT specialty, sum(services)::DOUBLE AS total_services,
       sum(payment)::DOUBLE AS total_medicare_payment,
       sum(payment) / nullif(sum(services), 0) AS avg_cost_per_claim,
       count(DISTINCT provider_npi) AS total_providers,
       row_number() OVER (ORDER BY sum(payment) DESC NULLS LAST, specialty NULLS LAST)::INT
           AS payment_rank,
       payment_rank <= 10 AS is_top_ten
FROM provider_facts
GROUP BY specialty
