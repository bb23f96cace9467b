-- uses: exact_facts, dim_procedures
SELECT row_number() OVER (ORDER BY sum(payment) DESC NULLS LAST, hcpcs_description NULLS LAST)::INT
           AS payment_rank,
       hcpcs_description, min(hcpcs_category) AS hcpcs_category,
       sum(payment)::DOUBLE AS total_medicare_payment, sum(services)::DOUBLE AS total_services,
       sum(beneficiaries)::BIGINT AS beneficiary_count
FROM exact_facts
LEFT JOIN dim_procedures USING (hcpcs_code)
GROUP BY hcpcs_description
QUALIFY payment_rank <= 10
