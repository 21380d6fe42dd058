WITH versions AS (
    SELECT *, (user_id, start_time, end_time, pages_visited, device, actions) AS content
    FROM {{batch_sessions}}
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY session_id ORDER BY batch_no)
)
SELECT session_id,
       (row_number() OVER in_turn)::INT AS version_no,
       batch_no AS from_batch,
       lead(batch_no) OVER in_turn AS to_batch,
       user_id, start_time, end_time, device,
       coalesce(partition_month <> lag(partition_month) OVER in_turn, false) AS month_changed
FROM versions
WINDOW in_turn AS (PARTITION BY session_id ORDER BY batch_no)
