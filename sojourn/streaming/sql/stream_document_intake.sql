WITH lines AS (
    SELECT *,
           CASE
               WHEN body IS NULL THEN 'broken'
               WHEN session_id IS NULL THEN 'no_key'
               WHEN seq > min(seq) OVER (PARTITION BY session_id) THEN 'duplicate'
               WHEN start_time IS NULL THEN 'no_date'
               ELSE 'accepted'
           END AS outcome
    FROM {{export_documents}}
)
SELECT seq, outcome, session_id,
       CASE WHEN outcome = 'accepted' THEN start_time::DATE END AS partition_date
FROM lines
