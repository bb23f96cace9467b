-- uses: claim_versions
SELECT stage, count(data_year) AS row_count,
       sum(tot_srvcs::DECIMAL(20, 2) * avg_mdcr_pymt_amt)::DOUBLE AS total_payment,
       max(load_date) AS latest_load_date
FROM (
    VALUES ('before_rollback', 'now'), ('target_version', 'restore_point'),
           ('after_rollback', 'restore_point')
) stages (stage, version)
LEFT JOIN claim_versions USING (version)
GROUP BY stage
