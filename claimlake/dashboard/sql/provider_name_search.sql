-- uses: exact_facts, dim_providers
SELECT provider_npi, provider_name, specialty, sum(payment)::DOUBLE AS total_medicare_payment,
       sum(services)::DOUBLE AS total_services
FROM dim_providers
LEFT JOIN exact_facts USING (provider_npi)
WHERE provider_name ILIKE '%dor%'
GROUP BY ALL
