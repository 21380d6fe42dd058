WITH hours AS (
    SELECT *, unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour_start
    FROM {{clean_sessions}}
    WHERE end_time > start_time
)
SELECT hour_start,
       count(*) AS open_sessions,
       count(*) FILTER (date_trunc('hour', start_time) = hour_start) AS started_sessions,
       count(DISTINCT user_id) AS unique_users,
       sum(
           epoch_us(least(end_time, hour_start + INTERVAL 1 HOUR))
           - epoch_us(greatest(start_time, hour_start))
       ) / 1e6 AS session_seconds
FROM hours
GROUP BY hour_start
