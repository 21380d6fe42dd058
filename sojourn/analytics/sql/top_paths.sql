WITH routes AS (
    SELECT device_type, list_filter(path, lambda page, i: i = 1 OR page <> path[i - 1]) AS route
    FROM {{clean_sessions}}
    WHERE len(path) > 0
)
SELECT device_type,
       (row_number() OVER (PARTITION BY device_type ORDER BY count(*) DESC, route))::INT
           AS route_rank,
       route,
       count(*) AS total_sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY device_type) AS share
FROM routes
GROUP BY device_type, route
QUALIFY route_rank <= 20
