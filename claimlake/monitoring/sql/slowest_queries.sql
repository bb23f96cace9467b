SELECT row_number() OVER (ORDER BY execution_ms DESC NULLS LAST, query_id)::INT AS slow_rank,
       query_id, query_type, warehouse_size, query_text[:80] AS query_preview,
       round(execution_ms // 60 * 0.001, 2)::DOUBLE AS exec_minutes,
       round(queued_ms * 0.001, 1)::DOUBLE AS queued_seconds,
       round(1000 * bytes_scanned::HUGEINT // 1073741824 * 0.001, 2)::DOUBLE AS gb_scanned,
       rows_produced
FROM query_history
WHERE (warehouse_name, execution_status) = ('MAIN_WH', 'SUCCESS')
  AND start_time >= TIMESTAMP '2024-01-13'
QUALIFY slow_rank <= 20
