-- uses: fct_claims
SELECT claim_key, provider_npi, hcpcs_code, data_year,
       COLUMNS('^avg_|^total_(submitted|medicare)'),
       ['avg_submitted_charge', 'avg_medicare_payment', 'total_submitted_charges',
        'total_medicare_allowed', 'total_medicare_payment', 'total_medicare_standardized'
       ][first_negative] AS failing_column
FROM (
    SELECT *, list_position([amount < 0 FOR amount IN amounts], true) AS first_negative
    FROM (SELECT *, list_value(*COLUMNS('^avg_|^total_(submitted|medicare)')) AS amounts
          FROM fct_claims)
)
WHERE first_negative IS NOT NULL
