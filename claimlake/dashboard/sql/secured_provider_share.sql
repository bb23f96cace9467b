-- uses: visible_facts
SELECT provider_npi, sum(payment)::DOUBLE AS total_medicare_payment,
       sum(payment) / (SELECT nullif(sum(payment), 0) FROM visible_facts) AS visible_share,
       sum(payment) / (SELECT nullif(sum(payment), 0) FROM exact_facts) AS national_share
FROM visible_facts
GROUP BY provider_npi
