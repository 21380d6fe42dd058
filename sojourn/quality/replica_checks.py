"""Replica checks not covered by the audit: partition layout, payloads, and source or mart drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from sojourn.functions.agents import browser, device_type
from sojourn.functions.fingerprints import fingerprint
from sojourn.functions.json_values import field_text, with_fields
from sojourn.functions.months import month_label, parse_month_label, table_prefix
from sojourn.functions.times import parse_timestamp
from sojourn.operators.dedup import clean_sessions
from sojourn.operators.payloads import unpack
from sojourn.operators.staging import with_partition_date
from sojourn.schemas import (
    COLLECTION,
    DAILY_MART_KEY,
    DEVICE_MART_KEY,
    REPLICA_KEY,
    TIME_FIELDS,
)

_COMPARED_FIELDS = ("user_id", "device", *TIME_FIELDS)


def date_range_aggregates() -> list[Column]:
    """Return the ``first_date`` and ``last_date`` aggregate expressions for replica rows."""
    return [
        F.min("partition_date").alias("first_date"),
        F.max("partition_date").alias("last_date"),
    ]


def list_partitions(replica: DataFrame, collection: str = COLLECTION) -> DataFrame:
    """List each partition with its table name, parsed label, row count, date range and max id."""
    partition_stats = replica.groupBy("partition_month").agg(
        count("*").alias("row_count"),
        *date_range_aggregates(),
        F.max("id").alias("max_id"),
    )
    year, month = parse_month_label(col("partition_month"))
    return partition_stats.select(
        "partition_month",
        concat(lit(table_prefix(collection)), "partition_month").alias("table_name"),
        year.alias("label_year"),
        month.alias("label_month"),
        *partition_stats.columns[1:],
    )


def cross_month_sessions(replica: DataFrame) -> DataFrame:
    """Find sessions in multiple partitions. They pass the audit, but the marts count each row."""
    labels = collect_set("partition_month")
    return (
        replica.groupBy("session_id")
        .agg(
            sort_array(labels).alias("months"),
            size(labels).cast("bigint").alias("month_count"),
            count("*").alias("row_count"),
            *date_range_aggregates(),
        )
        .filter(col("month_count") > 1)
    )


def invalid_payload_times(replica: DataFrame) -> DataFrame:
    """Find non-empty, unparseable payload timestamps, which fail the daily mart in strict mode."""
    time_structs = (
        struct(lit(name).alias("field_name"), col("fields")[name].alias("value"))
        for name in TIME_FIELDS
    )
    value = col("value")
    return (
        with_fields(replica, "data", times=TIME_FIELDS)
        .select("*", inline(array(*time_structs)))
        .filter((value != "") & parse_timestamp(value).isNull())
        .withColumn("raw_value", field_text(value))
        .groupBy("partition_month", "id", "field_name", "session_id", "raw_value")
        .agg(count("*").alias("copies"))
    )


def reconcile(collection: DataFrame, replica: DataFrame) -> DataFrame:
    """Return sessions that are ``missing`` (source only), ``orphan`` (replica only) or ``stale``.

    All replica rows for a key match the source if their min and max fingerprints do, so each key
    is aggregated to those two values before the join, regardless of its row count.
    """
    row_hash = fingerprint("partition_date", *_COMPARED_FIELDS)
    prepared = with_partition_date(collection).withColumn(
        "user_id", col("user_id").cast("string")
    )
    source = clean_sessions(prepared, row_hash.alias("expected")).select(
        month_label(col("start_date")).alias("partition_month"),
        "session_id",
        col("seq").alias("source_seq"),
        "expected",
    )
    stored = (
        unpack(replica, *_COMPARED_FIELDS)
        .groupBy(*REPLICA_KEY)
        .agg(
            count("*").alias("n"),
            F.min(row_hash).alias("least"),
            F.max(row_hash).alias("greatest"),
        )
    )
    is_stale = (col("least") != col("expected")) | (col("greatest") != col("expected"))
    status = (
        when(isnull("n"), "missing")
        .when(isnull("source_seq"), "orphan")
        .when(is_stale, "stale")
        .alias("status")
    )
    return (
        source.join(stored, REPLICA_KEY, "full_outer")
        .select(
            *REPLICA_KEY, status, zeroifnull("n").alias("replica_rows"), "source_seq"
        )
        .filter(isnotnull("status"))
    )


def mart_drift(replica: DataFrame, daily_mart: DataFrame) -> DataFrame:
    """Classify each daily mart date as ``current``, ``stale``, ``missing`` or ``orphan``."""
    actual = (
        unpack(replica, "user_id")
        .groupBy(col("partition_date").alias("summary_date"))
        .agg(count("*").alias("sessions"), count_distinct("user_id").alias("users"))
    )
    stored = daily_mart.withColumnsRenamed(
        {"total_sessions": "sessions", "unique_users": "users"}
    )
    return _compute_drift(stored, actual, DAILY_MART_KEY, ["sessions", "users"])


def device_mart_drift(replica: DataFrame, device_mart: DataFrame) -> DataFrame:
    """Classify each device type and browser pair with the same statuses as ``mart_drift``.

    Orphans are often categories produced by retired classification rules.
    """
    user_agents = unpack(replica, "device")
    actual = user_agents.groupBy(device_type(), browser()).agg(
        count("*").alias("sessions")
    )
    stored = device_mart.withColumnRenamed("sessions_count", "sessions")
    return _compute_drift(stored, actual, DEVICE_MART_KEY, ["sessions"])


def _compute_drift(
    stored: DataFrame, actual: DataFrame, join_keys: list[str], metrics: list[str]
) -> DataFrame:
    status = (
        when(isnull("stored"), "missing")
        .when(isnull("actual"), "orphan")
        .when(col("stored") == col("actual"), "current")
        .otherwise("stale")
    )
    return (
        stored.select(*join_keys, struct(*metrics).alias("stored"))
        .join(
            actual.select(*join_keys, struct(*metrics).alias("actual")),
            join_keys,
            "full_outer",
        )
        .select(
            *join_keys,
            *(col(f"stored.{name}").alias(f"stored_{name}") for name in metrics),
            *(zeroifnull(f"actual.{name}").alias(f"actual_{name}") for name in metrics),
            status.alias("status"),
        )
    )
