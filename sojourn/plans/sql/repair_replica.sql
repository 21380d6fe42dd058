WITH kept AS (
    SELECT *,
           strftime(partition_date, '%Y_%m') AS right_month,
           partition_month = right_month AS at_home
    FROM session_replica
    QUALIFY 1 = row_number() OVER (
        PARTITION BY session_id ORDER BY at_home DESC, partition_date DESC, id DESC, partition_month
    )
)
SELECT session_id, partition_month, id, partition_date, data FROM kept WHERE at_home
UNION ALL
SELECT session_id,
       right_month,
       (SELECT coalesce(max(id), 0) FROM session_replica r WHERE r.partition_month = right_month)
           + row_number() OVER (PARTITION BY right_month ORDER BY session_id),
       partition_date,
       data
FROM kept
WHERE NOT at_home
