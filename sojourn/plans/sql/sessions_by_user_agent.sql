SELECT device,
       {{device_type}} AS device_type,
       {{browser}} AS browser,
       count(*) AS sessions_count,
       min(partition_date) AS first_date,
       max(partition_date) AS last_date
FROM {{replica_payloads}}
GROUP BY ALL
