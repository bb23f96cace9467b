-- uses: provider_facts
SELECT state_abbr, data_year, census_region, sum(payment)::DOUBLE AS total_medicare_payment,
       sum(standardized)::DOUBLE AS total_medicare_standardized,
       sum(payment) / nullif(sum(services), 0) AS avg_cost_per_claim,
       sum(standardized) / nullif(sum(services), 0) AS avg_standardized_cost
FROM provider_facts
WHERE census_region <> 'Territory / Other'
GROUP BY ALL
