WITH sessions AS (
    SELECT *,
           count(*) OVER (PARTITION BY user_id, browser) AS browser_sessions,
           start_date - (dense_rank() OVER (PARTITION BY user_id ORDER BY start_date))::INT AS run
    FROM {{clean_sessions}}
    WHERE user_id IS NOT NULL
), streaks AS (
    SELECT *, count(DISTINCT start_date) OVER (PARTITION BY user_id, run) AS streak FROM sessions
)
SELECT user_id,
       count(*) AS total_sessions,
       count(DISTINCT start_date) AS active_days,
       min(start_date) AS first_date,
       max(start_date) AS last_date,
       max(streak) AS longest_streak,
       sum(micros) / 1e6 AS total_duration_seconds,
       len(list_distinct(flatten(list(path)))) AS distinct_pages,
       first(browser ORDER BY browser_sessions DESC, browser) AS main_browser
FROM streaks
GROUP BY user_id
