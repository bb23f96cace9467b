-- uses: raw_table_keys
FROM (
    SELECT data_year, count(*) FILTER (table_name = 'raw_claims') AS claim_rows,
           count(*) FILTER (table_name = 'raw_providers') AS provider_rows,
           count(*) FILTER (table_name = 'raw_procedures') AS procedure_rows
    FROM raw_table_keys
    GROUP BY ALL
)
LEFT JOIN (
    SELECT data_year, max(load_date) AS latest_load_date,
           round(sum(tot_srvcs::DECIMAL(20, 2) * avg_mdcr_pymt_amt) * 0.000001, 2)::DOUBLE
               AS payment_millions
    FROM raw_claims
    GROUP BY ALL
) USING (data_year)
