-- Cut each session at midnight, then count the pieces that are open whenever one begins.
WITH days AS (
    SELECT start_time, end_time, unnest(range(start_date, end_time, INTERVAL 1 DAY)) AS midnight
    FROM {{clean_sessions}}
    WHERE end_time > start_time
), instants AS (
    SELECT DISTINCT midnight, greatest(start_time, midnight) AS instant FROM days
)
SELECT midnight::DATE AS summary_date, count(*) AS peak_sessions, instant AS peak_time
FROM instants JOIN days USING (midnight)
WHERE start_time <= instant AND instant < end_time
GROUP BY midnight, instant
QUALIFY row_number() OVER (PARTITION BY midnight ORDER BY count(*) DESC, instant) = 1
