-- uses: provider_facts
SELECT user_principal_name, count(claim_key) AS fact_rows,
       count(DISTINCT provider_npi) AS total_providers,
       sum(payment)::DOUBLE AS total_medicare_payment
FROM (
    SELECT lower(user_principal_name) AS user_principal_name, list(allowed_entity_type) AS labels
    FROM user_facility_mapping
    WHERE user_principal_name IS NOT NULL
    GROUP BY 1
)
LEFT JOIN provider_facts ON list_has_any(labels, ['ALL', entity_type])
GROUP BY ALL
