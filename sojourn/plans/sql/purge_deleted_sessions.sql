WITH judged AS (
    SELECT *, EXISTS (FROM user_sessions s WHERE s.session_id = r.session_id) AS stays
    FROM {{replica_payloads}} r
)
SELECT partition_date AS summary_date,
       count(*) FILTER (NOT stays) AS removed_rows,
       count(*) FILTER (stays) AS total_sessions,
       count(DISTINCT user_id) FILTER (stays) AS unique_users,
       CASE WHEN bool_or(stays) THEN sum(micros) FILTER (stays) / 1e6 / count(*) FILTER (stays)
            ELSE 0 END AS avg_duration_seconds
FROM judged
GROUP BY partition_date
