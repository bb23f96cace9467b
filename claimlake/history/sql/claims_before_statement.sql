-- uses: claim_entries
SELECT claim.data_year, statement_id, sum(held)::BIGINT AS row_count,
       round(sum(claim.tot_srvcs::DECIMAL(20, 2) * claim.avg_mdcr_pymt_amt * held) * 0.000001, 2)
           ::DOUBLE AS payment_millions
FROM (
    SELECT claim, statement_id, sum(copies)::INT AS held
    FROM claim_entries
    JOIN (
        SELECT statement_id, min(committed_at) AS started,
               count(*) FILTER (change_action = 'DELETE' AND NOT is_update) AS deleted
        FROM claim_changes
        GROUP BY statement_id
        HAVING deleted > 0
        ORDER BY deleted DESC, statement_id
        LIMIT 1
    ) ON committed_at < started
    GROUP BY ALL
    HAVING held > 0
)
GROUP BY 1, 2
