WITH sessions AS (
    SELECT user_id, seq, start_time,
           greatest(start_time, end_time) AS ends,
           max(ends) OVER (
               PARTITION BY user_id ORDER BY start_time, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS latest_end
    FROM {{clean_sessions}}
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *,
           1 + count(*) FILTER (start_time > latest_end + INTERVAL 30 MINUTE)
               OVER (PARTITION BY user_id ORDER BY start_time, seq) AS visit_no
    FROM sessions
)
SELECT user_id, visit_no,
       min(start_time) AS visit_start, max(ends) AS visit_end, count(*) AS total_sessions
FROM numbered
GROUP BY ALL
