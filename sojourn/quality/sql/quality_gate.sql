SELECT count(DISTINCT partition_month) AS months_checked,
       (
           SELECT count(*)
           FROM (SELECT count(*) AS n FROM session_replica GROUP BY partition_month, session_id)
           WHERE n > 1
       ) AS total_duplicates,
       count(*) FILTER (is_misplaced) AS total_partition_errors,
       CASE
           WHEN count(DISTINCT (partition_month, session_id)) < count(*) THEN 'duplicates'
           WHEN total_partition_errors > 0 THEN 'misplaced'
           ELSE 'passed'
       END AS verdict
FROM {{labelled_replica}}
