SELECT 'user_sessions' AS source_table, * FROM user_sessions
UNION ALL
SELECT 'session_changes', * EXCLUDE (batch_no) FROM session_changes
