SELECT user_id,
       count(*) AS total_sessions,
       min(start_time) AS first_start,
       max(start_time) AS last_start,
       sum(micros) / 1e6 AS total_duration_seconds,
       last(session_id ORDER BY start_time, seq) AS last_session_id,
       last(device ORDER BY start_time, seq) AS last_device
FROM {{clean_sessions}}
WHERE user_id IS NOT NULL
GROUP BY user_id
