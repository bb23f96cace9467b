-- uses: claim_checks
SELECT check_name, count(fails) AS evaluated, count(*) FILTER (fails) AS unexpected,
       100 * unexpected / nullif(evaluated, 0) AS unexpected_pct, unexpected = 0 AS success
FROM claim_checks
GROUP BY check_name
UNION ALL
SELECT 'row_count', count(*), NULL, NULL, count(*) BETWEEN 1000 AND 10000000 FROM raw_claims
