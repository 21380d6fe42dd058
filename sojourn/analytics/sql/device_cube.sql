SELECT coalesce(partition_month, 'ALL') AS start_month,
       coalesce(s.device_type, 'ALL') AS device_type,
       coalesce(s.browser, 'ALL') AS browser,
       count(*) AS total_sessions,
       count(DISTINCT user_id) AS unique_users,
       sum(micros) / 1e6 / count(*) AS avg_duration_seconds
FROM {{clean_sessions}} s
GROUP BY CUBE (partition_month, s.device_type, s.browser)
HAVING total_sessions > 0
