-- The wall-clock time that the text t names, or null.
CASE
    WHEN regexp_full_match(
        t, '\d{4}-\d\d?-\d\d?([T ]([01]?\d|2[0-3]):\d\d(:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?'
    ) THEN try_cast(regexp_replace(t, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
    WHEN regexp_full_match(
        t,
        '(\d{4}/\d\d?/\d\d?|\d\d?/\d\d?/\d{4}|\d{8}|[A-Za-z]+ \d\d?, \d{4}|\d\d? [A-Za-z]{3} \d{4})'
        || '( \d\d?:\d\d(:\d\d)?)?'
    ) THEN try_strptime(
        t || [' 0:00:00', ':00', ''][len(string_split(t, ':'))],
        [
            '%Y/%m/%d %H:%M:%S', '%m/%d/%Y %H:%M:%S', '%d/%m/%Y %H:%M:%S', '%Y%m%d %H:%M:%S',
            '%B %d, %Y %H:%M:%S', '%b %d, %Y %H:%M:%S', '%d %b %Y %H:%M:%S'
        ]
    )
END
