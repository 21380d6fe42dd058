SELECT session_id,
       list_sort(list(DISTINCT partition_month)) AS months,
       count(DISTINCT partition_month) AS month_count,
       count(*) AS row_count,
       min(partition_date) AS first_date,
       max(partition_date) AS last_date
FROM session_replica
GROUP BY session_id
HAVING month_count > 1
