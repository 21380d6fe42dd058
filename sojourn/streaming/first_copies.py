"""Stateful stream deduplication that keeps the first row for each key.

``dropDuplicates`` would keep an arbitrary row within a micro-batch and shuffle all duplicates of a
key to one task. Instead, the state store holds a running row count per key. A key is new if that
count equals its count in the current micro-batch. Work per micro-batch does not grow with history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from sojourn.operators.dedup import deduplicate_by_key
from sojourn.runtime import cached
from sojourn.sources.warehouse import Warehouse
from sojourn.streaming.runner import BatchHandler, start

_ROWS_SEEN_COLUMN = "_rows_seen"


def start_dedup_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    warehouse: Warehouse,
    name: str,
    every: str | None,
) -> StreamingQuery:
    """Wrap ``runner.start`` for handlers using ``get_source_rows`` and ``get_first_seen_rows``."""
    keyed_df = stream_df.filter(isnotnull("session_id"))
    counts_df = keyed_df.groupBy("session_id").agg(count("*").alias(_ROWS_SEEN_COLUMN))

    def update_state_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Materialize the batch to commit its state; a handler may skip reading it on replay.
            batch_df.count()
            handler(batch_df, batch_id)

    rows_and_counts_df = stream_df.unionByName(counts_df, allowMissingColumns=True)
    return start(rows_and_counts_df, update_state_and_process, warehouse, name, every)


def get_source_rows(batch_df: DataFrame) -> DataFrame:
    """Return all source rows in a micro-batch, excluding the running-count rows."""
    return batch_df.filter(isnull(_ROWS_SEEN_COLUMN)).drop(_ROWS_SEEN_COLUMN)


def replace_source_rows(batch_df: DataFrame, replacement_df: DataFrame) -> DataFrame:
    """Replace a micro-batch's source rows with ``replacement_df``, which must have the same keys."""
    counts_df = batch_df.filter(isnotnull(_ROWS_SEEN_COLUMN)).select(
        "session_id", _ROWS_SEEN_COLUMN
    )
    return replacement_df.unionByName(counts_df, allowMissingColumns=True)


def get_first_seen_rows(batch_df: DataFrame) -> DataFrame:
    """Return the first row of each previously unseen key, with its batch row count as ``copies``.

    Running-count rows have a null ``seq``, so they are neither selected nor counted.
    """
    keyed_df = batch_df.filter(isnotnull("session_id"))
    deduped_df = deduplicate_by_key(
        keyed_df, ["session_id"], copies=count("seq"), _ever=F.max(_ROWS_SEEN_COLUMN)
    )
    return deduped_df.filter(col("copies") == col("_ever")).drop(
        _ROWS_SEEN_COLUMN, "_ever"
    )
