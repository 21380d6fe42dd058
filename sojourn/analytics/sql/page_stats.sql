WITH page_views AS (
    SELECT seq, user_id, len(path) AS pages,
           unnest(path) AS url, generate_subscripts(path, 1) AS place
    FROM {{clean_sessions}}
)
SELECT url,
       count(*) AS page_views,
       count(DISTINCT seq) AS total_sessions,
       count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (place = 1) AS entries,
       count(*) FILTER (place = pages) AS exits,
       count(*) FILTER (pages = 1) AS bounces
FROM page_views
GROUP BY url
