WITH times AS (
    SELECT partition_month,
           id,
           unnest(['start_time', 'end_time']) AS field_name,
           session_id,
           unnest([raw_start, raw_end]) AS raw_value,
           unnest([start_time, end_time]) AS parsed
    FROM {{replica_payloads}}
)
SELECT * EXCLUDE (parsed), count(*) AS copies
FROM times
WHERE raw_value <> '' AND parsed IS NULL
GROUP BY ALL
