-- Every row of the replica with the session fields of its payload.
WITH json_texts AS (SELECT *, data AS text FROM session_replica)
SELECT * FROM {{session_fields}}
