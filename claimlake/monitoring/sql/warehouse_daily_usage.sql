SELECT warehouse_name, credits::DOUBLE AS credits_24h,
       round(2 * credits, 2)::DOUBLE AS estimated_cost_usd_24h,
       active / 60000 AS active_minutes_24h,
       statements AS query_count_24h, waited / 60000 AS minutes_queries_waited_24h
FROM (
    SELECT warehouse_name, sum(credits_used) AS credits, sum(execution_ms) AS active,
           sum(queued_ms) AS waited, count(DISTINCT query_id) AS statements
    FROM query_history
    WHERE start_time >= TIMESTAMP '2024-01-19'
    GROUP BY ALL
)
