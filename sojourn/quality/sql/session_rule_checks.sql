WITH checks AS (
    SELECT seq, unnest([
        ('key_format', regexp_full_match(session_id, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')),
        ('user_present', user_id IS NOT NULL),
        ('start_present', start_time IS NOT NULL),
        ('end_present', end_time IS NOT NULL),
        ('duration_range', coalesce(epoch(end_time - start_time) BETWEEN 60 AND 7200, true)),
        ('page_count', len(pages_visited) BETWEEN 1 AND 5),
        ('action_count', len(actions) BETWEEN 1 AND 5),
        ('device_present', device <> '')
    ]) AS outcome
    FROM user_sessions
)
SELECT outcome[1] AS rule_name,
       count(*) AS checked_rows,
       count(*) FILTER (outcome[2] IS NOT TRUE) AS failed_rows,
       min(seq) FILTER (outcome[2] IS NOT TRUE) AS first_failed_seq
FROM checks
GROUP BY 1
