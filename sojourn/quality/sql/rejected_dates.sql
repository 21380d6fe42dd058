SELECT session_id,
       seq,
       raw_start AS raw_value,
       CASE WHEN raw_start <> '' THEN 'unparseable' ELSE 'missing' END AS reason,
       min(seq) FILTER (start_time IS NOT NULL) OVER copies AS first_valid_seq
FROM {{export_documents}}
WHERE session_id IS NOT NULL
WINDOW copies AS (PARTITION BY session_id)
QUALIFY seq = min(seq) OVER copies AND start_time IS NULL
