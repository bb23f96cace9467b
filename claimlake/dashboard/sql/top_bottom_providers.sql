-- uses: provider_facts
SELECT list_name,
       row_number() OVER (
           PARTITION BY list_name
           ORDER BY if(list_name = 'top', -paid, paid), provider_name NULLS LAST, provider_npi
       )::INT AS list_rank,
       provider_npi, provider_name, specialty, paid::DOUBLE AS total_medicare_payment,
       served::DOUBLE AS total_services, paid / nullif(served, 0) AS avg_cost_per_claim,
       paid / (SELECT nullif(sum(payment), 0) FROM exact_facts) AS provider_share
FROM (
    SELECT provider_npi, provider_name, specialty, sum(payment) AS paid, sum(services) AS served,
           unnest(['top', 'bottom']) AS list_name
    FROM provider_facts
    GROUP BY 1, 2, 3
    HAVING paid IS NOT NULL
)
QUALIFY list_rank <= 10
