SELECT partition_month, session_id, count(*) AS n, count(DISTINCT id) AS distinct_ids
FROM session_replica
GROUP BY ALL
HAVING n > 1
