SELECT partition_date AS summary_date,
       count(DISTINCT partition_month) AS source_tables,
       count(*) AS total_sessions,
       count(DISTINCT (partition_month, user_id)) FILTER (user_id IS NOT NULL) AS summed_users,
       sum(micros) / 1e6 AS total_duration_seconds,
       summed_users - count(DISTINCT user_id) AS overcount
FROM {{replica_payloads}}
GROUP BY partition_date
