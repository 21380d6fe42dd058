"""Active user and retention metrics.

Sessions are first deduplicated to one row per user and day, week or month. Per-user window
partitions are therefore bounded by the number of periods, even for heavily shared accounts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    date_add,
    datediff,
    day,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
    trunc,
    try_divide,
    zeroifnull,
)

from sojourn.functions.measures import sum_where
from sojourn.functions.months import month_start
from sojourn.operators.dedup import known_user_sessions
from sojourn.operators.ranges import fill_missing_dates

ACTIVE_WINDOW_DAYS = (1, 7, 30)


def rolling_active_users(collection: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active user counts for each date.

    For each date, a user is attributed only to their most recent active day. This makes the counts
    additive and avoids a distinct count over a sliding window.
    """
    next_active_date = lead("start_date").over(
        Window.partitionBy("user_id").orderBy("start_date")
    )
    attribution_days = least(
        datediff(next_active_date, "start_date"), lit(max(ACTIVE_WINDOW_DAYS))
    )
    counts = (
        known_user_sessions(collection)
        .select("user_id", "start_date")
        .distinct()
        .withColumn("days", attribution_days)
        .groupBy("start_date", "days")
        .count()
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add("start_date", "age").alias("summary_date"))
        .agg(
            *(
                sum_where(col("age") < n, "count").alias(f"users_{n}d")
                for n in ACTIVE_WINDOW_DAYS
            )
        )
    )
    return fill_missing_dates(counts, "summary_date", "users_1d").withColumn(
        "stickiness", try_divide("users_1d", "users_30d")
    )


def user_lifecycle(collection: DataFrame) -> DataFrame:
    """Count active (new, retained or returning) and lapsed users per month."""
    previous_active_month = lag("month_start").over(
        Window.partitionBy("user_id").orderBy("month_start")
    )
    previous_month = add_months("month_start", -1)
    last_active = col("last_active")
    counts = (
        known_user_sessions(collection)
        .select("user_id", month_start("start_date"))
        .distinct()
        .withColumn("last_active", previous_active_month)
        .groupBy("month_start")
        .agg(
            count("*").alias("active_users"),
            count_if(last_active.isNull()).alias("new_users"),
            count_if(last_active == previous_month).alias("retained_users"),
            count_if(last_active < previous_month).alias("returning_users"),
        )
    )
    monthly_counts = fill_missing_dates(counts, "month_start", "active_users").filter(
        day("month_start") == 1
    )
    previous_counts = monthly_counts.select(
        add_months("month_start", 1).alias("month_start"),
        col("active_users").alias("before"),
    )
    return (
        monthly_counts.join(previous_counts, "month_start", "left")
        .withColumn("lapsed_users", zeroifnull("before") - col("retained_users"))
        .drop("before")
    )


def cohort_retention(collection: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each user's first session."""
    week_offset = (datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    # Every user in a cohort is active in its first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        known_user_sessions(collection)
        .select("user_id", trunc("start_date", "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", week_offset)
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )
