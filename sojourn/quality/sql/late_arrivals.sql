WITH arrivals AS (
    SELECT start_date,
           CASE WHEN regexp_full_match(object_id, '[0-9a-fA-F]{24}')
                THEN make_timestamp(try_cast('0x' || object_id[:8] AS BIGINT) * 1000000)
           END AS inserted
    FROM {{clean_sessions}}
)
SELECT start_date AS summary_date,
       count(*) AS total_sessions,
       count(*) - count(inserted) AS unknown_sessions,
       count(*) FILTER (inserted > start_date + INTERVAL 25 HOUR) AS late_sessions,
       max(inserted::DATE - start_date)::INT AS max_days_behind
FROM arrivals
GROUP BY start_date
