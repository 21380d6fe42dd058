SELECT partition_month,
       session_id,
       CASE
           WHEN count(r.id) = 0 THEN 'missing'
           WHEN s.seq IS NULL THEN 'orphan'
           WHEN bool_or(
               (r.partition_date, r.user_id, r.device, r.start_time, r.end_time)
               IS DISTINCT FROM (s.start_date, s.user_id::TEXT, s.device, s.start_time, s.end_time)
           ) THEN 'stale'
       END AS status,
       count(r.id) AS replica_rows,
       s.seq AS source_seq
FROM {{clean_sessions}} s
FULL JOIN {{replica_payloads}} r USING (partition_month, session_id)
GROUP BY partition_month, session_id, s.seq
HAVING status IS NOT NULL
