-- The rows of json_texts with the session fields of their column text. A broken text has no body.
WITH bodies AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text::JSON END AS body FROM json_texts
), times AS (
    SELECT *,
           list_transform(
               list_transform(
                   [body -> 'start_time', body -> 'end_time'],
                   lambda value: if(json_type(value) = 'VARCHAR', trim(value ->> '$', ' '), NULL)
               ),
               lambda t: {{readable_time}}
           ) AS times
    FROM bodies
)
SELECT * EXCLUDE (times),
       body ->> 'user_id' AS user_id,
       body ->> 'device' AS device,
       body ->> 'start_time' AS raw_start,
       body ->> 'end_time' AS raw_end,
       times[1] AS start_time,
       times[2] AS end_time,
       epoch_us(times[2]) - epoch_us(times[1]) AS micros
FROM times
