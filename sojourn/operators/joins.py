"""Joins in which one key may hold a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

# A routine batch is tiny beside the table that it meets. Up to this many of its keys are broadcast,
# so that the table is only scanned; beyond that, both sides are shuffled.
_MAX_BROADCAST_KEYS = 2_000_000


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table that has few rows per ``key``, even if one key dominates ``rows``.

    Adaptive execution broadcasts ``table`` if it proves small, and otherwise splits an oversized
    key over many tasks. But it splits only where both sides come straight from a shuffle, and a
    table that was aggregated or cached by the same key would be joined in place. Joining on the
    key's hash as well forces that shuffle, and keeps later steps from relying on its partitioning.
    """
    keys = [key] if isinstance(key, str) else key
    left, right = (
        side.withColumn("_key_hash", F.hash(*keys)) for side in (rows, table)
    )
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    """Mark a table of ``count`` keys, with little else, for broadcast if they are few enough."""
    return broadcast(keys) if count <= _MAX_BROADCAST_KEYS else keys


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    """Drop, without a shuffle, most rows that match none of a small batch of ``count`` rows."""
    if count > _MAX_BROADCAST_KEYS:
        return table
    wanted = broadcast(batch.select(xxhash64(*key).alias("_wanted")))
    return table.join(wanted, xxhash64(*key) == col("_wanted"), "left_semi")
