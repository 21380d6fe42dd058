-- Every row of the replica with the year and month that its label names, if any.
SELECT *,
       regexp_extract(partition_month, '(?:^|_)(\d{1,9})_(\d{1,9})$', ['y', 'm']) AS tokens,
       try_cast(tokens['y'] AS INT) AS label_year,
       try_cast(tokens['m'] AS INT) AS label_month,
       year(partition_date) <> label_year OR month(partition_date) <> label_month AS is_misplaced
FROM session_replica
