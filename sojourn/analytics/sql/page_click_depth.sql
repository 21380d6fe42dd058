WITH RECURSIVE sessions AS {{clean_sessions}}, edges AS (
    SELECT DISTINCT from_url, to_url FROM {{page_steps}}
), reached (url, click_depth, reached_from) USING KEY (url) AS (
    (
        SELECT path[1], 0, NULL::TEXT FROM sessions WHERE len(path) > 0
        GROUP BY path[1] ORDER BY count(*) DESC, path[1] LIMIT 1
    )
    UNION ALL
    SELECT to_url, click_depth + 1, min(from_url)
    FROM reached JOIN edges ON from_url = url
    WHERE to_url NOT IN (SELECT url FROM recurring.reached)
    GROUP BY to_url, click_depth
)
SELECT * FROM (SELECT DISTINCT unnest(path) AS url FROM sessions) LEFT JOIN reached USING (url)
