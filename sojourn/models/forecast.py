"""Forecast the daily number of sessions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    create_map,
    date_add,
    date_diff,
    date_sub,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    regr_avgx,
    regr_sxx,
    regr_sxy,
    sequence,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from sojourn.analytics.traffic import daily_counts
from sojourn.models.holdout import HOLDOUT_DAYS, ModelResult
from sojourn.runtime import materialise_with_totals

# The slope is shrunk toward zero: by half if the history has this many days, and less if longer.
_HALF_TREND_WINDOW_DAYS = 2 * HOLDOUT_DAYS

# Counts are clipped to roughly within this factor of their weekday's median, in both directions.
_OUTLIER_FACTOR = 2


def forecast_daily_sessions(collection: DataFrame) -> ModelResult:
    """Forecast the next four weeks and backtest on the last four.

    Each prediction is a linear trend multiplied by a weekday factor. Both are fitted on all dates
    before the start of the horizon, after clipping spikes and outages.
    """
    counts = daily_counts(collection)
    start_dates = create_map(
        lit("backtest"),
        date_sub(F.max("summary_date"), HOLDOUT_DAYS - 1),
        lit("forecast"),
        date_add(F.max("summary_date"), 1),
    )
    # The backtest and the forecast each get their own history (day < 0) and horizon.
    # Their window partitions stay small because they hold one row per date.
    day_offsets = sequence(date_diff("earliest", "first_date"), lit(HOLDOUT_DAYS - 1))
    earliest = least(F.min("summary_date"), start_dates["backtest"])
    daily_series = (
        counts.agg(start_dates.alias("roles"), earliest.alias("earliest"))
        .select("earliest", explode("roles").alias("row_role", "first_date"))
        .filter(isnotnull("first_date"))
        .withColumn("day", explode(day_offsets))
        .withColumn("summary_date", date_add("first_date", "day"))
        .join(counts, "summary_date", "left")
        .withColumn("known", when(col("day") < 0, col("total_sessions")))
    )
    actual = when(col("row_role") == "backtest", zeroifnull("total_sessions"))
    horizon = (
        _with_predictions(daily_series)
        .filter(col("day") >= 0)
        .select(
            "summary_date",
            "row_role",
            actual.alias("actual_sessions"),
            "predicted_sessions",
            "baseline",
        )
    )

    def mean_absolute_error(prediction_col: str) -> Column:
        return avg(F.abs(col(prediction_col) - col("actual_sessions")))

    predictions, scores = materialise_with_totals(
        horizon,
        error=mean_absolute_error("predicted_sessions"),
        baseline_error=mean_absolute_error("baseline"),
    )
    return ModelResult(predictions.drop("baseline"), scores)


def _with_predictions(daily_series: DataFrame) -> DataFrame:
    role_window = Window.partitionBy("row_role")
    weekday_window = Window.partitionBy("row_role", weekday("summary_date"))
    observed = col("known")
    median = col("usual")
    day = col("day")

    clipped = greatest(
        least(observed, (median + 1) * _OUTLIER_FACTOR), median / _OUTLIER_FACTOR - 1
    )
    weekday_factor = try_divide(
        avg("trimmed").over(weekday_window), avg("trimmed").over(role_window)
    )
    level = try_divide("trimmed", "factor")
    regularised_sxx = (
        regr_sxx(level, day).over(role_window) + _HALF_TREND_WINDOW_DAYS**3 / 12
    )
    slope = regr_sxy(level, day).over(role_window) / regularised_sxx
    trend = avg(level).over(role_window) + slope * (
        day - regr_avgx(level, day).over(role_window)
    )
    prediction = trend * col("factor")
    return (
        daily_series.withColumn("usual", F.median(observed).over(weekday_window))
        .withColumn("trimmed", when(observed.isNotNull(), clipped))
        .withColumn("factor", coalesce(weekday_factor, lit(1.0)))
        .withColumn("predicted_sessions", greatest(prediction, lit(0.0)))
        .withColumn("baseline", avg(observed).over(role_window))
    )
