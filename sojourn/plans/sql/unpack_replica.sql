SELECT partition_month, id, session_id, partition_date, user_id, start_time, end_time,
       micros / 1e6 AS duration_seconds,
       device,
       CASE WHEN json_type(body -> 'pages_visited') = 'ARRAY'
            THEN body ->> '$.pages_visited[*]' END AS pages_visited,
       CASE WHEN json_type(body -> 'actions') = 'ARRAY' THEN body ->> '$.actions[*]' END AS actions
FROM {{replica_payloads}}
