-- uses: staging_tests, dimension_tests, fact_tests
SELECT *, max(failed) OVER () = 0 AS run_passed
FROM (
    SELECT model, count(*)::INT AS tests, count_if(status = 'pass')::INT AS passed,
           count_if(status = 'warn')::INT AS warned, count_if(status = 'fail')::INT AS failed
    FROM (FROM staging_tests UNION ALL FROM dimension_tests UNION ALL FROM fact_tests)
    GROUP BY model
)
