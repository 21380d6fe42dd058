WITH actual AS (
    SELECT partition_date AS summary_date, count(*) AS sessions, count(DISTINCT user_id) AS users
    FROM {{replica_payloads}}
    GROUP BY ALL
)
SELECT summary_date,
       total_sessions AS stored_sessions,
       unique_users AS stored_users,
       coalesce(sessions, 0) AS actual_sessions,
       coalesce(users, 0) AS actual_users,
       CASE
           WHEN prior_daily_mart.summary_date IS NULL THEN 'missing'
           WHEN actual.summary_date IS NULL THEN 'orphan'
           WHEN total_sessions = sessions AND unique_users = users THEN 'current'
           ELSE 'stale'
       END AS status
FROM prior_daily_mart
FULL JOIN actual USING (summary_date)
