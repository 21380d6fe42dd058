WITH changes AS {{latest_changes}}, replica AS (
    SELECT partition_date, user_id, micros
    FROM {{replica_payloads}} ANTI JOIN changes USING (partition_month, session_id)
    UNION ALL
    SELECT changes.partition_date, user_id::TEXT, micros
    FROM changes LEFT JOIN session_replica USING (partition_month, session_id)
)
SELECT partition_date AS summary_date,
       count(*) AS total_sessions,
       count(DISTINCT user_id) AS unique_users,
       sum(micros) / 1e6 / count(*) AS avg_duration_seconds
FROM replica
GROUP BY ALL
