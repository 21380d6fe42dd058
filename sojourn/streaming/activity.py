"""Streaming session aggregates: traffic per five-minute window and running totals per user."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    expr,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from sojourn.functions.agents import device_type
from sojourn.functions.months import month_label
from sojourn.functions.times import floor_minutes
from sojourn.operators.dedup import session_seconds
from sojourn.operators.merge import merge_by_key
from sojourn.runtime import cached
from sojourn.sources.stored import StoredTable
from sojourn.sources.warehouse import Warehouse
from sojourn.streaming.first_copies import get_first_seen_rows, start_dedup_stream

WINDOW_MINUTES = 5

# A month has fewer than 18,000 (window, device type) pairs.
_MAX_BROADCAST_MONTHS = 48

# Maximum number of time ranges pushed down to the Parquet scan to cover the affected windows.
_MAX_PUSHED_RANGES = 32

_WINDOW_KEY = ["window_start", "device_type"]
_WINDOWS_SCHEMA = (
    "window_start timestamp_ntz, device_type string, total_sessions bigint, unique_users bigint, "
    "total_duration_seconds double"
)
_WINDOW_USERS_SCHEMA = (
    "window_start timestamp_ntz, device_type string, user_id bigint, sessions bigint, "
    "seconds decimal(28,6), month string"
)
_USER_TOTALS_SCHEMA = (
    "user_id bigint, total_sessions bigint, first_start timestamp_ntz, seconds decimal(38,6), "
    "last_start timestamp_ntz, last_seq bigint, last_session_id string, last_device string"
)


def _get_new_sessions(batch_df: DataFrame) -> DataFrame:
    return get_first_seen_rows(batch_df).filter(isnotnull("start_time"))


def windows_table(warehouse: Warehouse) -> StoredTable:
    """Open the table of traffic per window and device type. It grows with time, not data volume."""
    return warehouse.table("device_windows", _WINDOWS_SCHEMA)


def follow_device_windows(
    collection: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain the session count, exact distinct user count and total duration per window.

    Distinct counts are not additive, so each window's users are stored in a separate table. Each
    micro-batch appends to that table and recomputes the affected windows from it.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_start = floor_minutes(col("start_time"), WINDOW_MINUTES).alias(
            "window_start"
        )
        totals_df = (
            _get_new_sessions(batch_df)
            .groupBy(window_start, "device_type", "user_id")
            .agg(F.count("*").alias("sessions"), F.sum("seconds").alias("seconds"))
            .withColumn("month", month_label(col("window_start").cast("date")))
        )
        with cached(totals_df):
            _update_windows(totals_df, warehouse, batch_id)

    projected_df = collection.select(
        "seq",
        "session_id",
        "user_id",
        "start_time",
        session_seconds(),
        device_type(),
    )
    return start_dedup_stream(
        projected_df, process_batch, warehouse, "device_windows", every
    )


def _update_windows(totals_df: DataFrame, warehouse: Warehouse, batch_id: int) -> None:
    windows = windows_table(warehouse)
    window_users = warehouse.table(
        "device_window_users", _WINDOW_USERS_SCHEMA, "month", "window_start"
    )
    window_users.append(window_users.balanced(totals_df), progress=batch_id)

    months = window_users.changed_since(windows.commit.progress)
    affected_keys_df = totals_df.select(*_WINDOW_KEY).distinct()
    if len(months) <= _MAX_BROADCAST_MONTHS:
        affected_keys_df = broadcast(affected_keys_df)
    recomputed_df = (
        window_users.read(months)
        .filter(build_affected_ranges_filter(totals_df))
        .join(affected_keys_df, _WINDOW_KEY, "left_semi")
        .groupBy(*_WINDOW_KEY)
        .agg(
            F.sum("sessions").alias("total_sessions"),
            count_distinct("user_id").alias("unique_users"),
            F.sum("seconds").cast("double").alias("total_duration_seconds"),
        )
    )
    merged_df = merge_by_key(windows.read(), recomputed_df, _WINDOW_KEY)
    windows.overwrite(merged_df, progress=window_users.commit.version)


def build_affected_ranges_filter(affected_df: DataFrame) -> Column:
    """Build a ``window_start`` filter of literal ranges that skips the widest unaffected gaps.

    Collects one row per affected hour, so driver memory is bounded by the time span of the data.
    """
    by_hour = affected_df.groupBy(floor_minutes(col("window_start"), 60))
    hourly_bounds = by_hour.agg(F.min("window_start"), F.max("window_start")).collect()
    spans = sorted(row[1:] for row in hourly_bounds)
    if not spans:
        return lit(False)
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    splits = [0, *sorted(indices_by_gap[: _MAX_PUSHED_RANGES - 1]), len(spans)]
    template = "window_start BETWEEN timestamp_ntz'{}' AND timestamp_ntz'{}'"
    ranges = (
        template.format(spans[start][0], spans[end - 1][1])
        for start, end in pairwise(splits)
    )
    return expr(" OR ".join(ranges))


def user_totals_table(warehouse: Warehouse) -> StoredTable:
    return warehouse.table("user_activity", _USER_TOTALS_SCHEMA, key=["user_id"])


def follow_user_activity(
    collection: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals per user, choosing the latest session by start time, not arrival.

    Each micro-batch shuffles and upserts only the affected users.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = user_totals_table(warehouse)
        if table.has_applied(batch_id):
            return
        sessions_df = _get_new_sessions(batch_df).filter(isnotnull("user_id"))
        increments_df = sessions_df.select(
            "user_id",
            lit(1).alias("total_sessions"),
            col("start_time").alias("first_start"),
            "seconds",
            col("start_time").alias("last_start"),
            *(
                col(name).alias(f"last_{name}")
                for name in ("seq", "session_id", "device")
            ),
        )
        with cached(_aggregate_user_totals(increments_df)) as delta_df:
            if not table.exists():
                table.append(delta_df, progress=batch_id)
            elif count := delta_df.count():
                existing_df = table.read_keys(delta_df, count).join(
                    delta_df, "user_id", "left_semi"
                )
                table.correct(
                    _aggregate_user_totals(existing_df.unionByName(delta_df)),
                    {"": count},
                    progress=batch_id,
                )

    projected_df = collection.select(
        "seq", "session_id", "user_id", "start_time", session_seconds(), "device"
    )
    return start_dedup_stream(
        projected_df, process_batch, warehouse, "user_activity", every
    )


def _aggregate_user_totals(totals_df: DataFrame) -> DataFrame:
    latest_session = F.max(
        struct("last_start", "last_seq", "last_session_id", "last_device")
    )
    return (
        totals_df.groupBy("user_id")
        .agg(
            F.sum("total_sessions").alias("total_sessions"),
            F.min("first_start").alias("first_start"),
            F.sum("seconds").cast("decimal(38,6)").alias("seconds"),
            latest_session.alias("latest"),
        )
        .select("*", "latest.*")
        .drop("latest")
    )


def user_activity(warehouse: Warehouse) -> DataFrame:
    """Return each user's current totals and latest session."""
    totals_df = user_totals_table(warehouse).read()
    return totals_df.select(
        "user_id",
        "total_sessions",
        "first_start",
        "last_start",
        col("seconds").cast("double").alias("total_duration_seconds"),
        "last_session_id",
        "last_device",
    )
