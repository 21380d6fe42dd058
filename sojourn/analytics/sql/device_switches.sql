WITH pairs AS (
    SELECT user_id,
           device_type || '/' || browser AS from_class,
           lead(from_class) OVER (PARTITION BY user_id ORDER BY start_time, seq) AS to_class
    FROM {{clean_sessions}}
    WHERE user_id IS NOT NULL
)
SELECT from_class,
       to_class,
       count(*) AS transitions,
       count(DISTINCT user_id) AS unique_users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_class) AS share
FROM pairs
WHERE to_class IS NOT NULL
GROUP BY from_class, to_class
