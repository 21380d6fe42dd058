-- The first copy of each non-null key within its batch, if it has a start time.
SELECT DISTINCT *,
       start_time::DATE AS partition_date,
       strftime(start_time, '%Y_%m') AS partition_month,
       epoch_us(end_time) - epoch_us(start_time) AS micros
FROM session_changes
WHERE start_time IS NOT NULL
  AND seq IN (
      SELECT min(seq) FROM session_changes WHERE session_id IS NOT NULL
      GROUP BY batch_no, session_id
  )
