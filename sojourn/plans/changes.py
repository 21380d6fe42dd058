"""Per-batch load reports and session version history derived from a change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    trunc,
    when,
)

from sojourn.functions.measures import sum_where
from sojourn.functions.months import month_label
from sojourn.operators.dedup import clean_sessions
from sojourn.operators.staging import deduplicate_documents, with_partition_date
from sojourn.schemas import REPLICA_KEY, VALUE_FIELDS
from sojourn.sources.stored import StoredTable
from sojourn.sources.warehouse import Warehouse


def build_batch_report(changes: DataFrame, replica: DataFrame) -> DataFrame:
    """Count the rows each batch would extract, drop, insert and update, as a dry run.

    A session is an insert if its key is in neither the replica nor an earlier batch. After
    deduplication each key has at most one row per batch, which bounds the window size.
    """
    month = month_label(col("partition_date")).alias("partition_month")
    change_keys = with_partition_date(changes).select(
        "batch_no", "seq", "session_id", month
    )
    existing_keys = replica.select(
        *REPLICA_KEY, lit(True).alias("is_stored")
    ).distinct()
    deduplicated_df = (
        deduplicate_documents(change_keys, scope=["batch_no"])
        .join(existing_keys, REPLICA_KEY, "left")
        .withColumn(
            "first_batch", F.min("batch_no").over(Window.partitionBy(*REPLICA_KEY))
        )
    )
    has_key = isnotnull("session_id")
    is_loadable = has_key & isnotnull("partition_month")
    is_new = isnull("is_stored") & (col("batch_no") == col("first_batch"))
    affected_months = collect_set(when(is_loadable, col("partition_month")))
    return deduplicated_df.groupBy("batch_no").agg(
        F.sum("copies").alias("extracted"),
        sum_where(~has_key, "copies").alias("keyless"),
        count_if(has_key).alias("deduplicated"),
        count_if(has_key & ~is_loadable).alias("undated"),
        count_if(is_loadable & is_new).alias("inserted"),
        count_if(is_loadable & ~is_new).alias("updated"),
        size(affected_months).cast("bigint").alias("months_touched"),
    )


def build_session_history(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 session history, valid from ``from_batch`` until ``to_batch`` (exclusive).

    A batch with unchanged values does not create a new version. Each window partition holds at
    most one row per batch.
    """
    extra_cols = [name for name in VALUE_FIELDS if name != "start_time"]
    history_window = Window.partitionBy("session_id").orderBy("batch_no")
    values = struct(*VALUE_FIELDS)
    month = trunc("start_date", "month")
    return (
        clean_sessions(changes, *extra_cols, scope=["batch_no"])
        .withColumn("is_repeat", lag(values).over(history_window).eqNullSafe(values))
        .filter(~col("is_repeat"))
        .select(
            "session_id",
            row_number().over(history_window).alias("version_no"),
            col("batch_no").alias("from_batch"),
            lead("batch_no").over(history_window).alias("to_batch"),
            "user_id",
            "start_time",
            "end_time",
            "device",
            coalesce(lag(month).over(history_window) != month, lit(False)).alias(
                "month_changed"
            ),
        )
    )


def write_history(changes: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Rebuild the ``session_history`` table from the full change feed."""
    versions = build_session_history(changes)
    history = warehouse.table("session_history", versions.schema)
    history.overwrite(versions)
    return history
