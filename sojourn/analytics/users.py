"""User-level reports: profiles, top users, visits, device switches and linked ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from sojourn.functions.agents import BROWSERS, OTHER_BROWSER, browser, device_type
from sojourn.functions.months import month_start
from sojourn.functions.paths import page_path
from sojourn.functions.times import (
    MICROS_PER_MINUTE,
    add_minutes,
    time_bucket_index,
    to_micros,
)
from sojourn.operators.dedup import clean_sessions, known_user_sessions, session_seconds
from sojourn.operators.graphs import connected_components
from sojourn.operators.joins import join_lookup
from sojourn.operators.ordering import count_transitions, top_per_group


def user_profiles(collection: DataFrame) -> DataFrame:
    """Summarise each user's sessions, duration, active days, pages and most used browser."""
    sessions = known_user_sessions(
        collection, session_seconds(), browser(), "pages_visited"
    )
    browsers = sorted((*BROWSERS, OTHER_BROWSER))
    user_days = sessions.groupBy("user_id", "start_date").agg(
        count("*").alias("sessions"),
        F.sum("seconds").alias("seconds"),
        *(count_if(col("browser") == name).alias(name) for name in browsers),
    )
    user_window = Window.partitionBy("user_id").orderBy("start_date")
    continues_streak = (
        lag("start_date").over(user_window).eqNullSafe(date_sub("start_date", 1))
    )
    streak_start = F.max(when(~col("continues"), col("start_date"))).over(user_window)
    browser_sort_keys = (
        struct((-F.sum(name)).alias("rank"), lit(name).alias("name"))
        for name in browsers
    )
    activity = (
        user_days.withColumn("continues", continues_streak)
        .withColumn("streak", datediff("start_date", streak_start) + 1)
        .groupBy("user_id")
        .agg(
            F.sum("sessions").alias("total_sessions"),
            count("*").alias("active_days"),
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
            F.max("streak").cast("bigint").alias("longest_streak"),
            F.sum("seconds").cast("double").alias("total_duration_seconds"),
            least(*browser_sort_keys)["name"].alias("main_browser"),
        )
    )
    page_counts = (
        sessions.select(
            "user_id", explode(page_path(col("pages_visited"))).alias("url")
        )
        .groupBy("user_id")
        .agg(count_distinct("url").alias("pages"))
    )
    return activity.join(page_counts, "user_id", "left").select(
        *activity.columns[:-1],
        zeroifnull("pages").alias("distinct_pages"),
        "main_browser",
    )


def top_users_by_month(collection: DataFrame, limit: int = 10) -> DataFrame:
    """Return each month's top users by session count, with their session share and device count."""
    sessions = clean_sessions(collection, "user_id", "device").select(
        month_start("start_date"), "user_id", "device"
    )
    user_months = (
        sessions.filter(isnotnull("user_id"))
        .groupBy("month_start", "user_id")
        .agg(
            count("*").alias("total_sessions"),
            count_distinct("device").alias("distinct_devices"),
        )
    )
    top_users = top_per_group(
        user_months,
        ["month_start"],
        [desc("total_sessions"), "user_id"],
        limit,
        "user_rank",
    )
    return top_users.join(
        sessions.groupBy("month_start").count(), "month_start"
    ).select(
        "month_start",
        "user_rank",
        "user_id",
        "total_sessions",
        (col("total_sessions") / col("count")).alias("share"),
        "distinct_devices",
    )


def user_visits(collection: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Merge each user's sessions into visits, splitting on inactivity longer than ``gap_minutes``.

    Sessions that start in the same ``gap_minutes``-wide time bucket always belong to one visit.
    They are pre-aggregated, so each user's window partition has at most one row per bucket.
    """
    if gap_minutes < 1:
        raise ValueError("gap_minutes must be at least 1")
    time_bucket = time_bucket_index(
        to_micros(col("start_time")), gap_minutes * MICROS_PER_MINUTE
    )
    user_buckets = (
        known_user_sessions(collection, "end_time")
        .groupBy("user_id", time_bucket)
        .agg(
            F.min("start_time").alias("start"),
            F.max(greatest("start_time", "end_time")).alias("end"),
            count("*").alias("sessions"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("start")
    latest_end = F.max("end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_visit = col("start") <= add_minutes(latest_end, gap_minutes)
    return (
        user_buckets.withColumn("opens", when(continues_visit, 0).otherwise(1))
        .withColumn("visit_no", F.sum("opens").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("start").alias("visit_start"),
            F.max("end").alias("visit_end"),
            F.sum("sessions").alias("total_sessions"),
        )
    )


def device_switches(collection: DataFrame) -> DataFrame:
    """Count device type and browser transitions between users' consecutive sessions."""
    device_class = concat_ws("/", device_type(), browser()).alias("class")
    sessions = known_user_sessions(collection, device_class)
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_class"))
    return (
        count_transitions(sessions, "user_id", ["start_time", "seq"], "class")
        .groupBy(col("before").alias("from_class"), col("after").alias("to_class"))
        .agg(
            F.sum("count").alias("transitions"),
            count_distinct("user_id").alias("unique_users"),
        )
        .withColumn("share", col("transitions") / outgoing_total)
    )


def linked_users(collection: DataFrame) -> DataFrame:
    """Group user ids that are linked, directly or transitively, by a shared session id.

    Reads all rows, including duplicates. Each user in a session is linked to the session's minimum
    user id, which yields the same connected components as linking every pair.
    """
    known_user_rows = collection.filter(isnotnull("user_id"))
    session_users = (
        known_user_rows.filter(col("session_id") != "")
        .select("session_id", "user_id")
        .distinct()
    )
    shared_sessions = (
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("target"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = join_lookup(session_users, shared_sessions, "session_id").withColumnRenamed(
        "user_id", "source"
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    users = (
        known_user_rows.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .withColumn("group_id", coalesce("group_id", "user_id"))
    )
    non_root_counts = components.groupBy("group_id").count()
    return join_lookup(users, non_root_counts, "group_id", "left").select(
        "user_id", "group_id", (zeroifnull("count") + 1).alias("group_size")
    )
