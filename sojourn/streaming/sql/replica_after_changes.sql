-- The replica once the change feed has been applied. New rows have no fixed id, so it is null.
WITH changes AS {{latest_changes}}
SELECT partition_month, id, session_id, partition_date, user_id, device, end_time
FROM {{replica_payloads}} ANTI JOIN changes USING (partition_month, session_id)
UNION ALL
SELECT partition_month, id, session_id, changes.partition_date, user_id::TEXT, device, end_time
FROM changes LEFT JOIN session_replica USING (partition_month, session_id)
