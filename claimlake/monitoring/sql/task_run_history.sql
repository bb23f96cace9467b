SELECT task_name,
       row_number() OVER (
           PARTITION BY task_name
           ORDER BY coalesce(query_start_time, scheduled_time) DESC, run_id DESC
       )::INT AS run_rank,
       run_id, task_state, query_start_time, completed_time, rows_affected, error_message
FROM task_history
WHERE scheduled_time >= TIMESTAMP '2024-01-13'
QUALIFY run_rank <= 50
