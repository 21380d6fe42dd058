SELECT grain,
       date_trunc(grain, start_date)::DATE AS period_start,
       count(*) AS total_sessions,
       count(DISTINCT user_id) AS unique_users,
       sum(micros) / 1e6 / count(*) AS avg_duration_seconds,
       count(DISTINCT start_date) AS active_days
FROM (SELECT *, unnest(['week', 'month', 'year']) AS grain FROM {{clean_sessions}})
GROUP BY ALL
