-- uses: claim_versions
SELECT data_year, rows_then, rows_now, rows_now - rows_then AS rows_change,
       paid_then::DOUBLE AS payment_millions_then, paid_now::DOUBLE AS payment_millions_now,
       (coalesce(paid_now, 0) - coalesce(paid_then, 0))::DOUBLE AS payment_millions_change
FROM (
    SELECT data_year, count(*) FILTER (version = 'yesterday') AS rows_then,
           count(*) FILTER (version = 'now') AS rows_now,
           round(sum(millions) FILTER (version = 'yesterday'), 2) AS paid_then,
           round(sum(millions) FILTER (version = 'now'), 2) AS paid_now
    FROM (SELECT *, tot_srvcs::DECIMAL(20, 2) * avg_mdcr_pymt_amt * 0.000001 AS millions
          FROM claim_versions)
    WHERE version IN ('yesterday', 'now')
    GROUP BY data_year
)
