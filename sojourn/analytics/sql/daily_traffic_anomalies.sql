WITH sessions AS {{clean_sessions}}, calendar AS (
    SELECT unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY))::DATE AS day
    FROM sessions
), counts AS (
    SELECT day, count(seq) AS n FROM calendar LEFT JOIN sessions ON start_date = day GROUP BY day
), levels AS (
    SELECT today.day AS summary_date,
           today.n AS total_sessions,
           CASE WHEN count(earlier.n) = 4 THEN median(earlier.n) END AS baseline
    FROM counts today LEFT JOIN counts earlier ON today.day - earlier.day IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN baseline IS NULL THEN 'unknown'
           WHEN total_sessions > 2 * baseline THEN 'spike'
           WHEN total_sessions < baseline / 2 THEN 'drop'
           ELSE 'normal'
       END AS status
FROM levels
