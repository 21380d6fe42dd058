"""Validate incoming raw JSON lines and route each to the accepted or quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from sojourn.operators.staging import inspect_lines
from sojourn.runtime import cached
from sojourn.sources.stored import StoredTable
from sojourn.sources.warehouse import Warehouse
from sojourn.streaming.first_copies import (
    get_source_rows,
    get_first_seen_rows,
    start_dedup_stream,
)

ACCEPTED = "accepted"


def accepted_table(warehouse: Warehouse) -> StoredTable:
    schema = "seq bigint, session_id string, partition_date date, doc string"
    return warehouse.table("intake_accepted", schema)


def quarantine_table(warehouse: Warehouse) -> StoredTable:
    schema = "seq bigint, outcome string, session_id string, doc string"
    return warehouse.table("intake_quarantine", schema)


def _with_outcome(batch_df: DataFrame) -> DataFrame:
    first_seen_df = get_first_seen_rows(batch_df.drop("doc")).select(
        "seq", lit(True).alias("is_first")
    )
    outcome = (
        when(col("is_broken"), "broken")
        .when(isnull("session_id"), "no_key")
        .when(isnull("is_first"), "duplicate")
        .when(isnull("partition_date"), "no_date")
        .otherwise(ACCEPTED)
    )
    # Join on seq rather than session_id to avoid skew from hot keys.
    return (
        get_source_rows(batch_df)
        .join(first_seen_df, "seq", "left")
        .withColumn("outcome", outcome)
    )


def follow_export(
    lines_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Write each incoming line, unchanged and exactly once, to the accepted or quarantine table."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted = accepted_table(warehouse)
        quarantine = quarantine_table(warehouse)
        is_accepted = col("outcome") == ACCEPTED
        with cached(_with_outcome(batch_df)) as classified_df:
            rejected_df = quarantine.balanced(classified_df.filter(~is_accepted))
            accepted.append(classified_df.filter(is_accepted), progress=batch_id)
            quarantine.append(rejected_df, progress=batch_id)

    inspected_df = inspect_lines(lines_df).drop("raw_date")
    return start_dedup_stream(inspected_df, process_batch, warehouse, "intake", every)


def outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the validation outcome of every line ingested so far."""
    accepted_df = accepted_table(warehouse).read().withColumn("outcome", lit(ACCEPTED))
    classified_df = accepted_df.unionByName(
        quarantine_table(warehouse).read(), allowMissingColumns=True
    )
    return classified_df.select("seq", "outcome", "session_id", "partition_date")
