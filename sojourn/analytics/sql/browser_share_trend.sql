WITH shares AS (
    SELECT month_start,
           name AS browser,
           count(*) FILTER (s.browser = name) AS total_sessions,
           total_sessions / count(*) AS share
    FROM (
        SELECT *, unnest(['Chrome', 'Firefox', 'Safari', 'Opera', 'Other']) AS name
        FROM {{clean_sessions}}
    ) s
    GROUP BY month_start, name
)
SELECT later.*,
       earlier.share AS previous_share,
       later.total_sessions - earlier.total_sessions AS session_change
FROM shares later
LEFT JOIN shares earlier
    ON earlier.browser = later.browser
    AND earlier.month_start + INTERVAL 1 MONTH = later.month_start
