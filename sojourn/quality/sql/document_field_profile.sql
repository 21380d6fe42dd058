WITH objects AS (
    SELECT seq, body FROM {{export_documents}} WHERE body IS NOT NULL
), fields AS (
    SELECT seq, member.key AS field_name, arg_max(member.type, member.id) AS written_as
    FROM objects, json_each(body) AS member
    GROUP BY ALL
)
SELECT field_name,
       CASE
           WHEN written_as = 'VARCHAR' THEN 'string'
           WHEN written_as IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(written_as)
       END AS json_type,
       count(*) AS documents,
       count(*) / (SELECT count(*) FROM objects) AS share,
       min(seq) AS first_seq,
       max(seq) AS last_seq
FROM fields
GROUP BY 1, 2
