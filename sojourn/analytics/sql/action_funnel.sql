-- Each action becomes the digit of its step, so that reaching a step is a pattern match.
WITH sessions AS (
    SELECT device_type,
           user_id,
           coalesce(array_to_string(list_transform(actions, lambda action: list_position(
               ['view', 'cart', 'checkout', 'pay'],
               translate(
                   trim(action, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               )
           )), ''), '') AS digits
    FROM {{clean_sessions}}
), steps AS (
    SELECT *,
           unnest([1, 2, 3, 4]) AS step_no,
           unnest(['view', 'cart', 'checkout', 'pay']) AS step_name,
           digits LIKE unnest(['%1%', '%1%2%', '%1%2%3%', '%1%2%3%4%']) AS reached,
           digits LIKE unnest(['%', '%1%', '%1%2%', '%1%2%3%']) AS reached_before
    FROM sessions
)
SELECT device_type, step_no, step_name,
       count(*) FILTER (reached) AS total_sessions,
       count(DISTINCT user_id) FILTER (reached) AS unique_users,
       total_sessions / nullif(count(*) FILTER (reached_before), 0) AS conversion
FROM steps
GROUP BY device_type, step_no, step_name
