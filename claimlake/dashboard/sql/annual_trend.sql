-- uses: exact_facts
SELECT data_year AS year, sum(payment)::DOUBLE AS total_medicare_payment,
       sum(services)::DOUBLE AS total_services, sum(beneficiaries)::BIGINT AS beneficiary_count
FROM exact_facts
WHERE data_year BETWEEN 2019 AND 2024
GROUP BY data_year
