SELECT partition_date AS summary_date,
       count(*) AS total_sessions,
       count(DISTINCT user_id) AS unique_users,
       sum(micros) / 1e6 / count(*) AS avg_duration_seconds
FROM {{replica_payloads}}
GROUP BY ALL
UNION ALL
SELECT * FROM prior_daily_mart
WHERE summary_date NOT IN (SELECT partition_date FROM session_replica)
