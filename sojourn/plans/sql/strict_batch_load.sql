WITH runs AS (
    SELECT batch_no,
           CASE WHEN arg_min(start_time IS NOT NULL, seq) FILTER (session_id IS NULL)
                THEN min(seq) FILTER (session_id IS NULL) END AS offending_seq
    FROM session_changes
    GROUP BY batch_no
), written AS (
    SELECT * FROM {{batch_sessions}} JOIN runs USING (batch_no) WHERE offending_seq IS NULL
)
SELECT batch_no,
       offending_seq IS NULL AS accepted,
       offending_seq,
       (SELECT count(*) FROM written WHERE written.batch_no = runs.batch_no) AS loaded,
       (
           SELECT count(DISTINCT (partition_month, session_id))
           FROM written
           WHERE written.batch_no <= runs.batch_no
       ) AS replica_rows
FROM runs
