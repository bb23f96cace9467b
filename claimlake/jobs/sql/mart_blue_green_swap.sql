-- uses: mart_min_rows_gate, current_claims AS raw_claims, fact_tests
SELECT model, row_count AS live_rows_before, candidate_rows, failed_tests, warned_tests,
       failed_tests = 0 AS swapped, if(swapped, candidate_rows, row_count) AS live_rows_after
FROM (
    SELECT model, (SELECT count(*) FROM exact_facts) AS candidate_rows,
           count_if(status = 'fail')::INT AS failed_tests,
           count_if(status = 'warn')::INT AS warned_tests
    FROM fact_tests
    GROUP BY model
)
JOIN mart_min_rows_gate ON mart = model
