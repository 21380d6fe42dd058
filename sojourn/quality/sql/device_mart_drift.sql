WITH actual AS (
    SELECT {{device_type}} AS device_type, {{browser}} AS browser, count(*) AS sessions
    FROM {{replica_payloads}}
    GROUP BY ALL
)
SELECT device_type,
       browser,
       sessions_count AS stored_sessions,
       coalesce(sessions, 0) AS actual_sessions,
       CASE
           WHEN prior_device_mart.browser IS NULL THEN 'missing'
           WHEN sessions IS NULL THEN 'orphan'
           WHEN sessions_count = sessions THEN 'current'
           ELSE 'stale'
       END AS status
FROM prior_device_mart
FULL JOIN actual USING (device_type, browser)
