"""Approximate metrics from bounded-size sketches, for when exact aggregation is too expensive.

Distinct users are counted with theta sketches, which are exact up to 16,384 users and have a
standard error of 0.8% above that. Estimates are unaffected by row order or duplicates.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    call_function,
    col,
    count,
    explode,
    isnotnull,
    least,
    lit,
    months_between,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

from sojourn.analytics.durations import PERCENTILES
from sojourn.functions.months import month_start
from sojourn.operators.dedup import clean_sessions, known_user_sessions, session_seconds
from sojourn.operators.payloads import unpack
from sojourn.operators.ranges import with_periods
from sojourn.runtime import materialise_with_totals
from sojourn.sources.stored import StoredTable
from sojourn.sources.warehouse import Warehouse

_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000

# Limits the number of heavy-hitter user agent candidates, which are broadcast.
_MERGE_BUCKETS = 256


def user_sketch() -> Column:
    """Build a theta sketch of ``user_id``, hashed first because sketches skip empty strings."""
    return theta_sketch_agg(
        when(isnotnull("user_id"), xxhash64("user_id")), _SKETCH_BITS
    )


def approx_daily_users(replica: DataFrame) -> DataFrame:
    """Count sessions and estimate users per date in a replica, with one shuffle of sketches."""
    return (
        unpack(replica, "user_id")
        .groupBy(col("partition_date").alias("summary_date"))
        .agg(
            count("*").alias("total_sessions"),
            theta_sketch_estimate(user_sketch()).alias("approx_users"),
        )
    )


def write_daily_sketches(collection: DataFrame, warehouse: Warehouse) -> StoredTable:
    """Overwrite the table of daily session counts and user sketches."""
    table = warehouse.table(
        "daily_user_sketches", "start_date date, sessions bigint, users binary"
    )
    sessions_by_date = clean_sessions(collection, "user_id").groupBy("start_date")
    table.overwrite(
        sessions_by_date.agg(count("*").alias("sessions"), user_sketch().alias("users"))
    )
    return table


def roll_up_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into session counts and estimated users per week, month and year."""
    return (
        with_periods(daily_sketches, "start_date")
        .groupBy("grain", "period_start")
        .agg(
            count("*").alias("days_merged"),
            F.sum("sessions").alias("total_sessions"),
            theta_sketch_estimate(theta_union_agg("users", _SKETCH_BITS)).alias(
                "approx_users"
            ),
        )
    )


def audience_overlap(collection: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of users for each pair of months.

    The self-join runs on one sketch per month rather than on individual users.
    """
    sessions_by_month = known_user_sessions(collection).groupBy(
        month_start("start_date")
    )
    monthly_sketches, bounds = materialise_with_totals(
        sessions_by_month.agg(user_sketch().alias("users")),
        last_month=F.max("month_start"),
    )
    remaining_months = months_between(
        lit(bounds["last_month"]).cast("date"), "month_a"
    ).cast("int")
    union_size = theta_sketch_estimate(theta_union("users_a", "users_b", _SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("users_a", "users_b"))
    return (
        monthly_sketches.toDF("month_a", "users_a")
        .filter(remaining_months > 0)
        .withColumn("ahead", explode(sequence(lit(1), remaining_months)))
        .withColumn("month_b", add_months("month_a", "ahead"))
        .join(monthly_sketches.toDF("month_b", "users_b"), "month_b")
        .select(
            "month_a",
            "month_b",
            union_size.alias("approx_either"),
            least(intersection_size, union_size).alias("approx_both"),
        )
    )


def approx_duration_quantiles(collection: DataFrame) -> DataFrame:
    """Estimate the median and tail percentiles of session duration per day."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx(
        col("seconds").cast("double"), probabilities, _QUANTILE_ACCURACY
    )
    return (
        clean_sessions(collection, session_seconds())
        .filter(isnotnull("seconds"))
        .groupBy(col("start_date").alias("summary_date"))
        .agg(
            count("*").alias("timed_sessions"),
            *(
                quantiles[i].alias(f"p{percent}_seconds")
                for i, percent in enumerate(PERCENTILES)
            ),
        )
    )


def heavy_user_agents(collection: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find user agents in at least ``min_share`` of raw rows with an agent, including duplicates.

    The first pass keeps a fixed number of counters per task and merges them into a fixed number of
    buckets. An agent that meets the threshold overall also meets it in some bucket, so it is in
    that bucket's top k. The second pass counts only those candidates, so reported counts are exact.
    """
    agents = collection.select("device").filter(isnotnull("device"))
    k = math.ceil(2 / min_share)
    top_k = call_function("approx_top_k", col("device"), lit(k), lit(4 * k))
    candidates = (
        agents.groupBy(spark_partition_id() % _MERGE_BUCKETS)
        .agg(top_k.alias("top"))
        .select(explode("top.item").alias("candidate"))
        .distinct()
    )
    counts, totals = materialise_with_totals(
        agents.join(broadcast(candidates), col("device") == col("candidate"), "left")
        .groupBy(col("candidate").alias("device"))
        .agg(count("*").alias("approx_rows")),
        rows=F.sum("approx_rows"),
    )
    return counts.withColumn("total_rows", lit(totals["rows"]).cast("bigint")).filter(
        isnotnull("device") & (col("approx_rows") / col("total_rows") >= min_share)
    )
