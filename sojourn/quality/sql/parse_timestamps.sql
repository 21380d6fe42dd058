SELECT seq,
       start_time,
       end_time,
       CASE WHEN start_time IS NOT NULL THEN 'readable' WHEN raw_start <> '' THEN 'unparseable'
            ELSE 'missing' END AS start_status,
       CASE WHEN end_time IS NOT NULL THEN 'readable' WHEN raw_end <> '' THEN 'unparseable'
            ELSE 'missing' END AS end_status,
       micros / 1e6 AS duration_seconds
FROM {{export_documents}}
WHERE body IS NOT NULL
