-- uses: typed_release
SELECT data_year, replaced,
       (SELECT count(*) FROM raw_claims c WHERE c.data_year = t.data_year) AS rows_before,
       count(*) AS rows_after, max(load_date) AS latest_load_date,
       sum(tot_srvcs::DECIMAL(20, 2) * avg_mdcr_pymt_amt)::DOUBLE AS total_payment
FROM (
    SELECT *, true AS replaced FROM typed_release
    UNION ALL BY NAME
    SELECT *, false AS replaced FROM raw_claims ANTI JOIN typed_release USING (data_year)
) t
GROUP BY data_year, replaced
