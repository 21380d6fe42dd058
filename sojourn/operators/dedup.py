"""Deduplicate sessions, keeping the first record for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, min_by, struct
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from sojourn.functions.times import duration_seconds

_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Column | str = "seq",
    **aggregates: Column
) -> DataFrame:
    """Keep the row with the lowest ``order`` per key, treating null as a regular key value.

    Extra ``aggregates`` are computed over all rows for the key and added as named columns. Partial
    aggregation removes duplicates within each task before the shuffle, so hot keys cause no skew.
    """
    value_types = {
        field.name: field.dataType for field in df.schema if field.name not in keys
    }
    if isinstance(order, str) and all(
        isinstance(dtype, _FIXED_WIDTH_TYPES) for dtype in value_types.values()
    ):
        # Fixed-width columns allow hash aggregation; a struct would force sort-based aggregation.
        first_row = struct(*(min_by(name, order).alias(name) for name in value_types))
    else:
        first_row = min_by(struct(*value_types), order)
    deduplicated_df = df.groupBy(*keys).agg(
        first_row.alias("_first"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return deduplicated_df.select(
        *(
            name if name in keys else col("_first")[name].alias(name)
            for name in df.columns
        ),
        *aggregates,
    )


def clean_sessions(
    collection: DataFrame, *columns: Column | str, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the sessions that replication would load, projected to ``columns``.

    Keeps the first record per non-null key within ``scope``, then drops those with no start time.
    The result also includes ``session_id``, ``start_time`` and ``start_date``. Only the required
    columns are read and shuffled.
    """
    keys = [*scope, "session_id"]
    keyed_df = collection.filter(col("session_id").isNotNull())
    projected_df = keyed_df.select(*keys, "seq", "start_time", *columns)
    return (
        deduplicate_by_key(projected_df, keys)
        .filter(col("start_time").isNotNull())
        .withColumn("start_date", col("start_time").cast("date"))
    )


def known_user_sessions(collection: DataFrame, *columns: Column | str) -> DataFrame:
    """Return clean sessions with a non-null ``user_id``, including that column."""
    return clean_sessions(collection, "user_id", *columns).filter(
        col("user_id").isNotNull()
    )


def session_seconds() -> Column:
    """Return a typed session's signed duration as ``seconds``, or null if it has no end time."""
    return duration_seconds(col("start_time"), col("end_time")).alias("seconds")
