WITH targets AS {{batch_sessions}}, loads AS (
    SELECT batch_no,
           count(*) AS loaded,
           count(*) FILTER (
               session_id IN (
                   SELECT session_id FROM session_replica WHERE partition_month = t.partition_month
                   UNION
                   SELECT session_id FROM targets
                   WHERE partition_month = t.partition_month AND batch_no < t.batch_no
               )
           ) AS known,
           count(DISTINCT partition_month) AS months
    FROM targets t
    GROUP BY batch_no
)
SELECT batch_no,
       count(*) AS extracted,
       count(*) - count(session_id) AS keyless,
       count(DISTINCT session_id) AS deduplicated,
       deduplicated - coalesce(loaded, 0) AS undated,
       coalesce(loaded - known, 0) AS inserted,
       coalesce(known, 0) AS updated,
       coalesce(months, 0) AS months_touched
FROM session_changes LEFT JOIN loads USING (batch_no)
GROUP BY batch_no, loaded, known, months
