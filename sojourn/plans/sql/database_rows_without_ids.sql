-- What replicating the change feed leaves in the database. The ids are the database's choice.
SELECT 'rep_usersessions_' || partition_month AS table_name,
       session_id, partition_date, user_id, end_time, device
FROM {{latest_changes}}
