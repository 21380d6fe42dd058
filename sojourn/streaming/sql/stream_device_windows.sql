SELECT time_bucket(INTERVAL 5 MINUTE, start_time) AS window_start,
       device_type,
       count(*) AS total_sessions,
       count(DISTINCT user_id) AS unique_users,
       sum(micros) / 1e6 AS total_duration_seconds
FROM {{clean_sessions}}
GROUP BY ALL
