WITH active AS (
    SELECT DISTINCT user_id, start_date FROM {{clean_sessions}} WHERE user_id IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY))::DATE AS day
    FROM active
)
SELECT day AS summary_date,
       count(DISTINCT user_id) FILTER (start_date = day) AS users_1d,
       count(DISTINCT user_id) FILTER (start_date > day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       users_1d / nullif(users_30d, 0) AS stickiness
FROM calendar LEFT JOIN active ON start_date BETWEEN day - 29 AND day
GROUP BY day
