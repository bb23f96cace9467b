SELECT statement_id, (row_number() OVER in_order)::INT AS version_no, started AS committed_at,
       rows_inserted, rows_updated, rows_deleted, payment_change,
       ((SELECT count(*) FROM raw_claims) + sum(net_rows) OVER in_order)::BIGINT AS rows_after
FROM (
    SELECT statement_id, min(committed_at) AS started, sum(effect) AS net_rows,
           count(*) FILTER (effect = 1 AND NOT is_update) AS rows_inserted,
           count(*) FILTER (effect = 1 AND is_update) AS rows_updated,
           count(*) FILTER (effect = -1 AND NOT is_update) AS rows_deleted,
           coalesce(sum(tot_srvcs::DECIMAL(20, 2) * avg_mdcr_pymt_amt * effect), 0)::DOUBLE
               AS payment_change
    FROM (SELECT *, (change_action = 'INSERT')::INT - (change_action = 'DELETE')::INT AS effect
          FROM claim_changes)
    GROUP BY statement_id
)
WINDOW in_order AS (ORDER BY started, statement_id)
