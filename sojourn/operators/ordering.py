"""Running totals and row numbers that avoid sorting an entire group in one task.

A standard window sends each group to a single task, and a group can hold a full month of sessions.
These operators split each group into bounded blocks, process the blocks independently, and
propagate only the block totals between them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    when,
    zeroifnull,
)

from sojourn.runtime import materialise

# A first-level block spans 2**17 positions and a second-level block spans 2**23 blocks, so a
# 64-bit position yields at most 2**24 second-level blocks.
_BLOCK_BITS = (17, 23)


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    amount: Column,
    output_col: str,
    block_bits: Sequence[int] = _BLOCK_BITS,
) -> DataFrame:
    """Add the cumulative sum of ``amount`` within each group, including the current row.

    ``position_col`` must be an integer sort key that is unique within the group, which bounds block
    size regardless of data distribution. ``position_col`` and ``group_cols`` must not contain nulls.
    """

    def cumulative_sum(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(position_col)
        return F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if not block_bits:
        return df.withColumn(output_col, cumulative_sum(*group_cols))

    block_col = f"_block{len(block_bits)}"
    # A nullable block column would give each level its own null filter and rescan the input.
    blocked_df = df.withColumn(
        block_col, zeroifnull(shiftright(position_col, block_bits[0]))
    )
    block_totals = blocked_df.groupBy(*group_cols, block_col).agg(
        F.sum(amount).alias("_total")
    )
    prefix_sums = running_total(
        block_totals, group_cols, block_col, col("_total"), "_through", block_bits[1:]
    )
    offsets = prefix_sums.select(
        *group_cols, block_col, (col("_through") - col("_total")).alias("_before")
    )
    return (
        blocked_df.withColumn(output_col, cumulative_sum(*group_cols, block_col))
        .join(offsets, [*group_cols, block_col])
        .select(*df.columns, (col("_before") + col(output_col)).alias(output_col))
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    position_col: str,
    output_col: str,
    row_count: int | None = None,
) -> DataFrame:
    """Number each group's rows from 1, ordered by ``position_col`` as in ``running_total``.

    Uses a single window if ``row_count`` is given and fits in one block.
    """
    fits_one_block = row_count is not None and row_count <= 2 ** _BLOCK_BITS[0]
    block_bits = () if fits_one_block else _BLOCK_BITS
    return running_total(df, group_cols, position_col, lit(1), output_col, block_bits)


def with_sort_position(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a non-consecutive integer position that increases monotonically with ``order``.

    The values depend on Spark's range partition boundaries, so they are materialised immediately.
    """
    return materialise(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )


def count_transitions(
    df: DataFrame, group_col: str, order: Sequence[str], value_col: str
) -> DataFrame:
    """Count transitions between consecutive values (``before`` to ``after``) in each group.

    ``value_col`` must be non-null and low-cardinality. A transition may appear in several output
    rows, so callers must sum ``count``. Transitions are counted within balanced range partitions,
    then each partition's last value is paired with the first value in the group's next partition.
    """
    range_window = Window.partitionBy(group_col, "_range").orderBy(*order)
    is_first = row_number().over(range_window) == 1
    partial_counts = (
        df.repartitionByRange(group_col, *order)
        .withColumn("_range", spark_partition_id())
        .select(
            group_col,
            "_range",
            col(value_col).alias("before"),
            lead(value_col).over(range_window).alias("after"),
            is_first.alias("_opens"),
        )
        .groupBy(group_col, "_range", "before", "after")
        .agg(count("*").alias("count"), bool_or("_opens").alias("_opens"))
    )
    descending_window = Window.partitionBy(group_col).orderBy(desc("_range"))
    later_ranges = descending_window.rangeBetween(Window.unboundedPreceding, -1)
    next_first_value = last(when(col("_opens"), col("before")), ignorenulls=True)
    return (
        partial_counts.withColumn(
            "after", coalesce("after", next_first_value.over(later_ranges))
        )
        .filter(isnotnull("after"))
        .select(group_col, "before", "after", "count")
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row numbers.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn(output_col, rank).filter(col(output_col) <= limit)
