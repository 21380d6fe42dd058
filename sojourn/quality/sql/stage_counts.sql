WITH lines AS (
    SELECT *, session_id IS NOT NULL AND seq = min(seq) OVER (PARTITION BY session_id) AS is_first
    FROM {{export_documents}}
)
SELECT count(*) AS total_lines,
       count(*) FILTER (body IS NULL) AS broken,
       count(body) AS extracted,
       count(body) FILTER (session_id IS NULL) AS keyless,
       count(session_id) FILTER (NOT is_first) AS surplus_copies,
       count(DISTINCT session_id) AS deduplicated,
       count(*) FILTER (is_first AND start_time IS NULL) AS undated,
       count(start_time) FILTER (is_first) AS loaded
FROM lines
