SELECT partition_month,
       'rep_usersessions_' || partition_month AS table_name,
       label_year,
       label_month,
       count(*) AS row_count,
       min(partition_date) AS first_date,
       max(partition_date) AS last_date,
       max(id) AS max_id
FROM {{labelled_replica}}
GROUP BY ALL
