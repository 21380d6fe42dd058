WITH users AS (
    SELECT list(DISTINCT month_start) AS months,
           min(month_start) AS joined,
           max(month_start) AS gone
    FROM {{clean_sessions}}
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), calendar AS (
    SELECT unnest(generate_series(min(joined), max(gone), INTERVAL 1 MONTH))::DATE AS month_start
    FROM users
), states AS (
    SELECT month_start,
           joined = month_start AS is_new,
           list_contains(months, month_start) AS is_active,
           list_contains(months, (month_start - INTERVAL 1 MONTH)::DATE) AS was_active
    FROM calendar JOIN users ON joined <= month_start
)
SELECT month_start,
       count(*) FILTER (is_active) AS active_users,
       count(*) FILTER (is_new) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (is_active AND NOT was_active AND NOT is_new) AS returning_users,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_users
FROM states
GROUP BY month_start
