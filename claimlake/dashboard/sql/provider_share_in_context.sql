-- uses: provider_facts, dim_procedures
SELECT provider_npi, census_region, hcpcs_category, paid::DOUBLE AS total_medicare_payment,
       sum(paid) OVER context::DOUBLE AS all_providers_payment,
       sum(paid) FILTER (is_selected) OVER context::DOUBLE AS selected_providers_payment,
       paid / nullif(all_providers_payment, 0) AS provider_share,
       paid / nullif(selected_providers_payment, 0) AS selected_share
FROM (
    SELECT provider_npi, census_region, hcpcs_category, specialty = 'Cardiology' AS is_selected,
           sum(payment) AS paid
    FROM provider_facts LEFT JOIN dim_procedures USING (hcpcs_code)
    WHERE data_year = 2022
    GROUP BY ALL
)
WINDOW context AS (PARTITION BY census_region, hcpcs_category)
QUALIFY is_selected
