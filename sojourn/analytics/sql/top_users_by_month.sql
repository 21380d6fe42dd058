WITH users AS (
    SELECT month_start,
           user_id,
           count(*) AS total_sessions,
           count(*) / sum(count(*)) OVER (PARTITION BY month_start) AS share,
           count(DISTINCT device) AS distinct_devices
    FROM {{clean_sessions}}
    GROUP BY month_start, user_id
)
SELECT month_start,
       (row_number() OVER (PARTITION BY month_start ORDER BY total_sessions DESC, user_id))::INT
           AS user_rank,
       * EXCLUDE (month_start)
FROM users
WHERE user_id IS NOT NULL
QUALIFY user_rank <= 10
