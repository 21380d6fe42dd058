"""Expand ranges into rows: fill date gaps and explode rows into periods or slots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from sojourn.runtime import materialise_with_totals

GRAINS = ("week", "month", "year")

_MAX_ARRAY_LENGTH = 4096


def fill_missing_dates(counts: DataFrame, date_col: str, measure_col: str) -> DataFrame:
    """Return a zero-filled daily series from the first to the last date with ``measure_col`` > 0.

    ``counts`` must have one row per date. It is materialised once to determine the date range.
    """
    epoch_day = when(col(measure_col) > 0, unix_date(date_col))
    counts, bounds = materialise_with_totals(
        counts,
        first=zeroifnull(F.min(epoch_day)),
        after=zeroifnull(F.max(epoch_day) + 1),
    )
    days = counts.sparkSession.range(bounds["first"], bounds["after"])
    date_spine = days.select(date_from_unix_date(col("id").cast("int")).alias(date_col))
    return date_spine.join(counts, date_col, "left").fillna(0)


def with_periods(df: DataFrame, date_col: str) -> DataFrame:
    """Explode each row into its week, month and year, adding ``grain`` and ``period_start``."""
    periods = (
        struct(lit(grain).alias("grain"), trunc(date_col, grain).alias("period_start"))
        for grain in GRAINS
    )
    return df.select("*", inline(array(*periods)))


def explode_range(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row over the integers from ``start`` to ``end`` inclusive.

    Requires ``start <= end``. Long ranges are generated in chunks to bound the array size.
    """
    chunk_end = least("_last", col("_piece") + _MAX_ARRAY_LENGTH - 1)
    return (
        df.withColumn("_last", end)
        .withColumn("_piece", explode(sequence(start, "_last", lit(_MAX_ARRAY_LENGTH))))
        .withColumn(output_col, explode(sequence("_piece", chunk_end)))
        .drop("_piece", "_last")
    )
