SELECT from_url,
       to_url,
       count(*) AS transitions,
       count(DISTINCT seq) AS total_sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS probability
FROM {{page_steps}}
GROUP BY from_url, to_url
