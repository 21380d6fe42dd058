WITH sessions AS {{clean_sessions}}, held AS (
    SELECT seq, url, n, count(*) OVER (PARTITION BY url) / n AS support
    FROM (SELECT seq, unnest(list_distinct(path)) AS url, count(*) OVER () AS n FROM sessions)
    QUALIFY count(*) OVER (PARTITION BY url) * 1000 >= 3 * n
), combinations AS (
    SELECT [a.url, b.url] AS urls, a.n, a.support * b.support AS expected
    FROM held a JOIN held b USING (seq)
    WHERE a.url < b.url
    UNION ALL
    SELECT [a.url, b.url, c.url], a.n, a.support * b.support * c.support
    FROM held a JOIN held b USING (seq) JOIN held c USING (seq)
    WHERE a.url < b.url AND b.url < c.url
)
SELECT urls,
       len(urls)::INT AS set_size,
       count(*) AS total_sessions,
       count(*) / n AS support,
       count(*) / n / expected AS lift
FROM combinations
GROUP BY urls, n, expected
HAVING count(*) * 1000 >= 3 * n
