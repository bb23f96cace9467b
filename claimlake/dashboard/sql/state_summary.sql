-- uses: provider_facts
SELECT g.state_abbr, g.state_name, g.census_region, g.urban_rural_classification,
       count(DISTINCT provider_npi) AS total_providers,
       sum(payment)::DOUBLE AS total_medicare_payment,
       sum(payment) / nullif(sum(services), 0) AS avg_cost_per_claim,
       sum(payment) / (SELECT nullif(sum(payment), 0) FROM exact_facts) AS payment_share,
       row_number() OVER (ORDER BY sum(payment) DESC NULLS LAST, g.state_abbr NULLS LAST)::INT
           AS payment_rank
FROM provider_facts f
LEFT JOIN dim_geography g ON g.state_abbr = f.state_abbr
GROUP BY 1, 2, 3, 4
