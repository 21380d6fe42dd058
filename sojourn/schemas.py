"""Names and schema definitions shared across jobs."""

COLLECTION = "UserSessions"
KEY_FIELD = "session_id"
DATE_FIELD = "start_time"

# The non-key fields of a session.
VALUE_FIELDS = (
    "user_id",
    "start_time",
    "end_time",
    "pages_visited",
    "device",
    "actions",
)
TIME_FIELDS = ("start_time", "end_time")
LIST_FIELDS = ("pages_visited", "actions")

# Documented (min, max) bounds for session duration and for page and action list lengths.
SESSION_MINUTES = (1, 120)
LIST_LENGTHS = (1, 5)

SESSION_FIELDS = (
    "session_id string, user_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, "
    "pages_visited array<string>, device string, actions array<string>"
)

# seq is a row's position in its source. It orders a session's records for deduplication.
SESSIONS = f"seq bigint, object_id string, {SESSION_FIELDS}"
CHANGES = f"seq bigint, batch_no int, object_id string, {SESSION_FIELDS}"
LINES = "seq bigint, doc string"

REPLICA = "id bigint, session_id string, partition_date date, data string, partition_month string"
REPLICA_KEY = ["partition_month", "session_id"]

# The warehouse replica also stores the pre-parsed payload fields that the marts need, a
# fingerprint of the date and payload, and the last change feed batch that wrote the row.
PARSED_FIELDS = ("user_id", "device", "start_time", "end_time")
STORED_REPLICA = (
    f"{REPLICA}, parsed "
    "struct<user_id string, device string, start_time timestamp_ntz, end_time timestamp_ntz>, "
    "fingerprint bigint, batch_no int"
)

REJECTS = "seq bigint, session_id string, reason string, data string, source string"

DAILY_MART_NAME = "dm_daily_session_summary"
DAILY_MART = "summary_date date, total_sessions bigint, unique_users bigint, avg_duration_seconds double"
DAILY_MART_KEY = ["summary_date"]

DEVICE_MART_NAME = "dm_device_usage"
DEVICE_MART = "device_type string, browser string, sessions_count bigint"
DEVICE_MART_KEY = ["device_type", "browser"]
