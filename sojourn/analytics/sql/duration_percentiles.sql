WITH sorted AS (
    SELECT month_start, device_type, count(*) AS n, list(micros / 1e6 ORDER BY micros) AS seconds
    FROM {{clean_sessions}}
    WHERE micros IS NOT NULL
    GROUP BY ALL
)
SELECT month_start,
       device_type,
       n AS timed_sessions,
       seconds[1] AS min_seconds,
       seconds[(50 * n + 99) // 100] AS p50_seconds,
       seconds[(90 * n + 99) // 100] AS p90_seconds,
       seconds[(99 * n + 99) // 100] AS p99_seconds,
       seconds[n] AS max_seconds
FROM sorted
