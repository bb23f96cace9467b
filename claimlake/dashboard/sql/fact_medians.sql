-- uses: exact_facts
SELECT data_year, count(*) AS fact_rows,
       median(services::DECIMAL(30, 3))::DOUBLE AS median_services,
       median(avg_payment::DECIMAL(30, 3))::DOUBLE AS median_avg_cost
FROM exact_facts
GROUP BY ROLLUP (data_year)
