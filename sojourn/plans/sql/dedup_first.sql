SELECT *, start_time::DATE AS partition_date, count(*) OVER same_key AS copies
FROM user_sessions
WINDOW same_key AS (PARTITION BY session_id)
QUALIFY seq = min(seq) OVER same_key
