"""Session duration and concurrency metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from sojourn.functions.agents import device_type
from sojourn.functions.months import month_start
from sojourn.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    from_micros,
    time_bucket_index,
    to_micros,
)
from sojourn.operators.dedup import clean_sessions, session_seconds
from sojourn.operators.ordering import running_total
from sojourn.operators.ranges import explode_range

PERCENTILES = (50, 90, 99)

_MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Running-total blocks of 2**20 microseconds (~1 s). There are few enough per day for one level.
_SECOND_BLOCKS = (20,)


def duration_percentiles(collection: DataFrame) -> DataFrame:
    """Compute exact session duration percentiles per month and device type, without interpolation.

    Spark's exact percentile holds a group's values in memory. To avoid that, build a histogram of
    durations and find where the cumulative count reaches each percentile.
    """
    group_cols = ["month_start", "device_type"]
    micros = (col("seconds") * MICROS_PER_SECOND).cast("bigint").alias("micros")
    histogram = (
        clean_sessions(collection, session_seconds(), device_type())
        .filter(isnotnull("seconds"))
        .groupBy(month_start("start_date"), "device_type", micros)
        .count()
    )
    group_totals = histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("timed_sessions")
    )

    def percentile_seconds(percent: int) -> Column:
        reaches_percentile = col("up_to_here") * 100 >= col("timed_sessions") * percent
        return F.min(when(reaches_percentile, col("micros"))) / MICROS_PER_SECOND

    return (
        running_total(histogram, group_cols, "micros", col("count"), "up_to_here")
        .join(
            broadcast(group_totals), group_cols
        )  # At most two rows per month to broadcast.
        .groupBy(*group_cols, "timed_sessions")
        .agg(
            percentile_seconds(0).alias("min_seconds"),
            *(
                percentile_seconds(percent).alias(f"p{percent}_seconds")
                for percent in PERCENTILES
            ),
            percentile_seconds(100).alias("max_seconds"),
        )
    )


def _session_intervals(collection: DataFrame, *columns: str) -> DataFrame:
    """Return sessions with a positive duration as half-open ``[opens, closes)`` intervals."""
    return (
        clean_sessions(collection, "end_time", *columns)
        .filter(col("end_time") > col("start_time"))
        .select(
            to_micros(col("start_time")).alias("opens"),
            to_micros(col("end_time")).alias("closes"),
            *columns,
        )
    )


def peak_concurrency(collection: DataFrame) -> DataFrame:
    """Find each date's peak number of concurrent sessions and the time it is first reached.

    Concurrency is a per-date running total of +1 at each start and -1 at each end. Sessions emit
    an extra start event at every midnight they cross, so dates can be computed independently.
    """

    def make_event(timestamp: Column, delta: int) -> Column:
        return struct(timestamp.alias("instant"), lit(delta).alias("change"))

    start, end = col("opens"), col("closes")
    first_day, last_day = (
        time_bucket_index(ts, _MICROS_PER_DAY) for ts in (start, end)
    )
    boundary_events = array(make_event(start, 1), make_event(end, -1))
    midnight_events = transform(
        sequence(first_day + 1, last_day),
        lambda day: make_event(day * _MICROS_PER_DAY, 1),
    )
    deltas = (
        _session_intervals(collection)
        .select(
            inline(
                when(
                    last_day > first_day, concat(boundary_events, midnight_events)
                ).otherwise(boundary_events)
            )
        )
        .groupBy("instant")
        .agg(F.sum("change").alias("change"))
        .withColumn("summary_date", from_micros(col("instant")).cast("date"))
    )
    peak = F.max(struct("open", (-col("instant")).alias("earliness")))
    return (
        running_total(
            deltas, ["summary_date"], "instant", col("change"), "open", _SECOND_BLOCKS
        )
        .filter(col("open") > 0)
        .groupBy("summary_date")
        .agg(
            peak["open"].alias("peak_sessions"),
            from_micros(-peak["earliness"]).alias("peak_time"),
        )
    )


def hourly_load(collection: DataFrame) -> DataFrame:
    """Aggregate sessions, users and session time for each clock hour that overlaps a session."""
    start, end = col("opens"), col("closes")
    first_hour, last_hour = (
        time_bucket_index(ts, MICROS_PER_HOUR) for ts in (start, end - 1)
    )
    hour_start = col("hour") * MICROS_PER_HOUR
    overlap = least(end, hour_start + MICROS_PER_HOUR) - greatest(start, hour_start)
    total_overlap = F.sum(overlap.cast("decimal(18)")).cast("double")
    return (
        explode_range(
            _session_intervals(collection, "user_id"), first_hour, last_hour, "hour"
        )
        .groupBy(from_micros(hour_start).alias("hour_start"))
        .agg(
            count("*").alias("open_sessions"),
            count_if(start >= hour_start).alias("started_sessions"),
            count_distinct("user_id").alias("unique_users"),
            (total_overlap / MICROS_PER_SECOND).alias("session_seconds"),
        )
    )
