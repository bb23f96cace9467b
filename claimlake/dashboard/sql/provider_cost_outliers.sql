-- uses: exact_facts
SELECT provider_npi, hcpcs_code, data_year, avg_payment::DOUBLE AS avg_medicare_payment, peer_count,
       middle::DOUBLE AS peer_median, avg_payment / middle AS cost_ratio
FROM exact_facts
JOIN (
    SELECT hcpcs_code, data_year, count(*) AS peer_count,
           median(avg_payment::DECIMAL(30, 3)) AS middle
    FROM exact_facts
    WHERE avg_payment > 0
    GROUP BY ALL
) USING (hcpcs_code, data_year)
WHERE peer_count >= 10 AND avg_payment > 2 * middle
