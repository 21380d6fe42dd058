SELECT session_id,
       partition_month,
       row_number() OVER (PARTITION BY partition_month ORDER BY seq) AS id,
       start_date AS partition_date,
       object_id, user_id, end_time
FROM {{clean_sessions}}
