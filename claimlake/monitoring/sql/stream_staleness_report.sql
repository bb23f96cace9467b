SELECT *,
       floor((epoch_us(stale_after) - epoch_us(TIMESTAMP '2024-01-20')) / 3600e6)::BIGINT
           AS hours_until_stale,
       stale_after <= TIMESTAMP '2024-01-20' AS stale,
       row_number() OVER (ORDER BY stale_after, stream_name)::INT AS urgency_rank
FROM (
    SELECT stream_name, max(completed_time) FILTER (task_state = 'succeeded') AS last_consumed_at,
           coalesce(last_consumed_at, min(scheduled_time)) + INTERVAL 7 DAY AS stale_after
    FROM task_history
    WHERE stream_name IS NOT NULL
    GROUP BY stream_name
)
