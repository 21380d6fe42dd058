WITH RECURSIVE appearances AS (
    SELECT DISTINCT nullif(session_id, '') AS session_id, user_id
    FROM user_sessions
    WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other
    FROM appearances a JOIN appearances b USING (session_id)
), reach (user_id, other) AS (
    SELECT DISTINCT user_id, user_id FROM appearances
    UNION
    SELECT reach.user_id, links.other FROM reach JOIN links ON links.user_id = reach.other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
