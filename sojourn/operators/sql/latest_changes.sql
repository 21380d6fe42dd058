-- The last batch's version of each session in each month.
SELECT *
FROM {{batch_sessions}}
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY partition_month, session_id)
