WITH firsts AS (
    SELECT *
    FROM {{export_documents}}
    WHERE session_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY session_id)
)
SELECT session_id,
       strftime(start_time, '%Y_%m') AS partition_month,
       row_number() OVER (PARTITION BY partition_month ORDER BY seq) AS id,
       start_time::DATE AS partition_date,
       CASE WHEN json_structure(body -> '_id')::TEXT = '{"$oid":"VARCHAR"}'
            THEN body ->> '/_id/$oid' ELSE body ->> '_id' END AS object_id,
       user_id,
       raw_end AS end_time,
       len(list_distinct(list_append(json_keys(body), 'partition_date')))::INT AS field_count
FROM firsts
WHERE start_time IS NOT NULL
