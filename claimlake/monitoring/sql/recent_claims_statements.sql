SELECT row_number() OVER (ORDER BY start_time DESC, query_id DESC)::INT AS recency_rank,
       query_id, query_text, start_time, rows_produced
FROM query_history
WHERE start_time >= TIMESTAMP '2024-01-19' AND regexp_matches(query_text, '(?is)raw.claims')
QUALIFY recency_rank <= 20
