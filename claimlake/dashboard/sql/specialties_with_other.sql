-- uses: specialty_scatter
SELECT coalesce(best.specialty, 'Other') AS specialty_group,
       sum(payment)::DOUBLE AS total_medicare_payment, sum(services)::DOUBLE AS total_services,
       count(DISTINCT provider_npi) AS total_providers,
       sum(payment) / nullif(sum(services), 0) AS avg_cost_per_claim
FROM provider_facts f
LEFT JOIN (
    SELECT specialty FROM specialty_scatter WHERE specialty IS NOT NULL
    ORDER BY payment_rank LIMIT 8
) best ON best.specialty = f.specialty
GROUP BY 1
