-- Both marts of the rows in sessions, in one table.
SELECT 'daily' AS mart,
       strftime(start_time, '%Y-%m-%d') AS mart_key,
       count(*) AS total_sessions,
       count(DISTINCT user_id) AS unique_users,
       sum(micros) / 1e6 / count(*) AS avg_duration_seconds
FROM sessions
GROUP BY ALL
UNION ALL
SELECT 'device', {{device_type}} || '/' || {{browser}}, count(*), NULL, NULL
FROM sessions
GROUP BY ALL
