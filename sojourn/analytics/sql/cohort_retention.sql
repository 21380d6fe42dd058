WITH sessions AS (
    SELECT user_id,
           date_trunc('week', start_date)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM {{clean_sessions}}
    WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM sessions GROUP BY cohort_week
)
SELECT cohort_week,
       ((week - cohort_week) // 7)::INT AS week_offset,
       count(DISTINCT user_id) AS active_users,
       cohort_size,
       active_users / cohort_size AS retention
FROM sessions JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
