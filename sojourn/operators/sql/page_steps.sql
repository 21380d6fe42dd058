-- Every two neighbouring pages of a session's path.
SELECT seq, unnest(path[:-2]) AS from_url, unnest(path[2:]) AS to_url
FROM {{clean_sessions}}
WHERE len(path) > 1
