-- Dividing whole numbers down to one more decimal than is kept leaves the rounding exact.
SELECT warehouse_size, count(*) AS query_count,
       round(sum(execution_ms) // (10 * count(execution_ms)) * 0.01, 1)::DOUBLE AS avg_exec_seconds,
       round(max(execution_ms) * 0.001, 1)::DOUBLE AS max_exec_seconds,
       round(sum(queued_ms) // (10 * count(queued_ms)) * 0.01, 1)::DOUBLE AS avg_queue_seconds,
       round(sum(compile_ms) // (10 * count(compile_ms)) * 0.01, 1)::DOUBLE AS avg_compile_seconds,
       round(1000 * sum(bytes_scanned) // (1073741824 * count(bytes_scanned)) * 0.001, 2)::DOUBLE
           AS avg_gb_scanned
FROM query_history
WHERE (warehouse_name, execution_status) = ('MAIN_WH', 'SUCCESS')
  AND start_time >= TIMESTAMP '2023-12-21'
GROUP BY ALL
