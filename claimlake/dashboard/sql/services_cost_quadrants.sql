-- uses: provider_facts
SELECT provider_npi, hcpcs_code, specialty, sum(services)::DOUBLE AS total_services,
       sum(payment) / nullif(sum(services), 0) AS avg_cost_per_claim,
       sum(beneficiaries)::BIGINT AS beneficiary_count,
       CASE WHEN avg_cost_per_claim IS NOT NULL THEN format('{}_services_{}_cost',
           if(sum(services) > (SELECT median(services::DECIMAL(30, 3)) FROM exact_facts),
              'high', 'low'),
           if(sum(payment) * sign(sum(services))
              > abs(sum(services)) * (SELECT median(avg_payment::DECIMAL(30, 3)) FROM exact_facts),
              'high', 'low'))
       END AS quadrant
FROM provider_facts
GROUP BY 1, 2, 3
