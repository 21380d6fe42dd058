WITH RECURSIVE urls AS (
    SELECT url, count(*) OVER () AS n
    FROM (SELECT DISTINCT unnest(path) AS url FROM {{clean_sessions}})
), edges AS (
    SELECT from_url, to_url, count(*) / sum(count(*)) OVER (PARTITION BY from_url) AS share
    FROM {{page_steps}}
    WHERE from_url <> to_url
    GROUP BY from_url, to_url
), scores (iteration, url, score) AS (
    SELECT 0, url, 1 / n FROM urls
    UNION ALL
    SELECT iteration + 1,
           url,
           0.15 / n + 0.85 * (
               coalesce(received, 0)
               + sum(if(url IN (SELECT from_url FROM edges), 0, score)) OVER () / n
           )
    FROM scores
    JOIN urls USING (url)
    LEFT JOIN (
        SELECT to_url AS url, sum(score * share) AS received
        FROM scores JOIN edges ON from_url = url
        GROUP BY to_url
    ) USING (url)
    WHERE iteration < 20
)
SELECT url, score, (SELECT count(*) FROM edges WHERE to_url = url) AS in_links
FROM scores
WHERE iteration = 20
