WITH fresh AS (
    SELECT {{device_type}} AS device_type, {{browser}} AS browser, count(*) AS sessions_count
    FROM {{replica_payloads}}
    GROUP BY ALL
)
SELECT * FROM fresh
UNION ALL
SELECT * FROM prior_device_mart ANTI JOIN fresh USING (device_type, browser)
