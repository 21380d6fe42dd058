-- The first copy of each non-null key, if it has a start time.
SELECT *,
       start_time::DATE AS start_date,
       date_trunc('month', start_time)::DATE AS month_start,
       strftime(start_time, '%Y_%m') AS partition_month,
       epoch_us(end_time) - epoch_us(start_time) AS micros,
       list_filter(coalesce(pages_visited, []), lambda page: page <> '') AS path,
       {{device_type}} AS device_type,
       {{browser}} AS browser
FROM user_sessions
WHERE start_time IS NOT NULL
  AND seq IN (SELECT min(seq) FROM user_sessions WHERE session_id IS NOT NULL GROUP BY session_id)
