WITH compared AS (
    SELECT session_id, kept.seq, list_filter([
        CASE WHEN other.actions IS DISTINCT FROM kept.actions THEN 'actions' END,
        CASE WHEN other.device IS DISTINCT FROM kept.device THEN 'device' END,
        CASE WHEN other.end_time IS DISTINCT FROM kept.end_time THEN 'end_time' END,
        CASE WHEN other.pages_visited IS DISTINCT FROM kept.pages_visited THEN 'pages_visited' END,
        CASE WHEN other.start_time IS DISTINCT FROM kept.start_time THEN 'start_time' END,
        CASE WHEN other.user_id IS DISTINCT FROM kept.user_id THEN 'user_id' END
    ], lambda name: name IS NOT NULL) AS differences
    FROM user_sessions AS kept
    JOIN user_sessions AS other USING (session_id)
    WHERE kept.seq IN (SELECT min(seq) FROM user_sessions GROUP BY session_id)
)
SELECT session_id,
       count(*) AS copies,
       seq AS kept_seq,
       count(*) FILTER (len(differences) > 0) AS conflicting_copies,
       list_sort(list_distinct(flatten(list(differences)))) AS differing_fields
FROM compared
GROUP BY session_id, seq
HAVING copies > 1
