"""Traffic summaries by period, device and browser, and daily anomaly detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    percentile,
    struct,
    weekday,
    when,
)

from sojourn.functions.agents import BROWSERS, OTHER_BROWSER, browser, device_type
from sojourn.functions.measures import session_measures
from sojourn.functions.months import month_label, month_start
from sojourn.operators.dedup import clean_sessions, session_seconds
from sojourn.operators.ranges import fill_missing_dates, with_periods


def _preaggregate_by_user(sessions: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Pre-aggregate to one row per user and group before rows are expanded for subtotals."""
    return sessions.groupBy(*group_cols, "user_id").agg(
        count("*").alias("sessions"), F.sum("seconds").alias("seconds")
    )


def period_summary(collection: DataFrame) -> DataFrame:
    """Compute the daily mart's measures per week, month and year, with exact distinct users."""
    user_days = _preaggregate_by_user(
        clean_sessions(collection, "user_id", session_seconds()), "start_date"
    )
    return (
        with_periods(user_days, "start_date")
        .groupBy("grain", "period_start")
        .agg(
            *session_measures(col("sessions")),
            count_distinct("start_date").alias("active_days"),
        )
    )


def device_cube(collection: DataFrame) -> DataFrame:
    """Cube the daily mart's measures by month, device type and browser; ``ALL`` marks subtotals."""
    dimensions = ["start_month", "device_type", "browser"]
    sessions = clean_sessions(
        collection, "user_id", session_seconds(), device_type(), browser()
    ).withColumn("start_month", month_label(col("start_date")))
    return (
        _preaggregate_by_user(sessions, *dimensions)
        .cube(*dimensions)
        .agg(*session_measures(col("sessions")))
        .fillna("ALL", dimensions)
    )


def browser_share_trend(collection: DataFrame) -> DataFrame:
    """Compare each browser's monthly share of sessions with the previous calendar month."""
    browser_counts = (
        struct(
            lit(name).alias("browser"),
            count_if(col("browser") == name).alias("total_sessions"),
        )
        for name in (*BROWSERS, OTHER_BROWSER)
    )
    shares = (
        clean_sessions(collection, browser())
        .groupBy(month_start("start_date"))
        .agg(
            array(*browser_counts).alias("browsers"), count("*").alias("month_sessions")
        )
        .select("month_start", inline("browsers"), "month_sessions")
        .withColumn("share", col("total_sessions") / col("month_sessions"))
    )
    browser_window = Window.partitionBy("browser").orderBy("month_start")
    has_previous_month = lag("month_start").over(browser_window) == add_months(
        "month_start", -1
    )

    def previous_month_value(col_name: str) -> Column:
        return when(has_previous_month, lag(col_name).over(browser_window))

    return shares.drop("month_sessions").withColumns(
        {
            "previous_share": previous_month_value("share"),
            "session_change": col("total_sessions")
            - previous_month_value("total_sessions"),
        }
    )


def daily_counts(collection: DataFrame) -> DataFrame:
    """Return ``total_sessions`` for every ``summary_date`` from the first to last start date."""
    sessions_by_date = clean_sessions(collection).groupBy(
        col("start_date").alias("summary_date")
    )
    counts = sessions_by_date.agg(count("*").alias("total_sessions"))
    return fill_missing_dates(counts, "summary_date", "total_sessions")


def traffic_anomalies(collection: DataFrame, factor: float = 2) -> DataFrame:
    """Flag days with a session count above ``baseline * factor`` or below ``baseline / factor``.

    The baseline is the median count for the same weekday over the previous four weeks.
    """
    baseline_window = (
        Window.partitionBy(weekday("summary_date"))
        .orderBy("summary_date")
        .rowsBetween(-4, -1)
    )
    sessions = col("total_sessions")
    baseline = col("baseline")
    median = percentile(sessions, 0.5).over(baseline_window)
    has_history = count("*").over(baseline_window) == 4
    status = (
        when(baseline.isNull(), "unknown")
        .when(sessions > baseline * factor, "spike")
        .when(sessions * factor < baseline, "drop")
        .otherwise("normal")
    )
    return (
        daily_counts(collection)
        .withColumn("baseline", when(has_history, median))
        .withColumn("status", status)
    )
