-- Every line of the export with its session fields.
WITH json_texts AS (SELECT seq, doc AS text FROM session_docs)
SELECT *, body ->> 'session_id' AS session_id FROM {{session_fields}}
