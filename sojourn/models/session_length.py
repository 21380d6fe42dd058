"""Estimate the duration of sessions whose end time is missing or implausible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    explode,
    floor,
    hour,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    percentile,
    size,
    when,
)

from sojourn.functions.agents import device_type
from sojourn.functions.measures import sum_where
from sojourn.functions.paths import length
from sojourn.models.holdout import ModelResult, in_holdout, split_by_date
from sojourn.operators.dedup import clean_sessions, session_seconds
from sojourn.runtime import materialise, materialise_with_totals
from sojourn.schemas import LIST_LENGTHS, SESSION_MINUTES

# Minimum number of training sessions required to use a group's median.
_MIN_GROUP_SESSIONS = 20

_FEATURE_COUNT = 4


def _features() -> Column:
    """Bucket page count, device type, action count and hour into at most 7 * 2 * 7 * 8 groups."""
    length_cap = lit(LIST_LENGTHS[1] + 1)
    return array(
        least(length(col("pages_visited")), length_cap),
        (device_type() == "Mobile").cast("int"),
        least(length(col("actions")), length_cap),
        (hour("start_time") / 3).cast("int"),
    )


def estimate_durations(collection: DataFrame) -> ModelResult:
    """Predict each session's duration as the median of training sessions in its feature group.

    The median minimises absolute error and can be fitted in one pass. If a group has too few
    sessions, trailing features are dropped one at a time, falling back to the global training median.
    """
    min_seconds, max_seconds = (minutes * 60 for minutes in SESSION_MINUTES)
    features_df = clean_sessions(
        collection, session_seconds(), _features().alias("group")
    )
    seconds = col("seconds").cast("double")
    valid_seconds = when(seconds.between(min_seconds, max_seconds), seconds)
    role = (
        when(valid_seconds.isNull(), "missing")
        .when(in_holdout(), "test")
        .otherwise("train")
    )
    is_test = col("row_role") == "test"

    def mean_absolute_error(prediction_col: str) -> Column:
        return avg(when(is_test, F.abs(col(prediction_col) - col("actual_seconds"))))

    with split_by_date(features_df) as sessions:
        labelled_df = sessions.select(
            "session_id",
            role.alias("row_role"),
            valid_seconds.alias("actual_seconds"),
            "group",
        )
        predictions, metrics = materialise_with_totals(
            labelled_df.join(
                broadcast(_compute_group_medians(labelled_df)), "group"
            ).drop("group"),
            test_rows=count_if(is_test),
            error=mean_absolute_error("predicted_seconds"),
            baseline_error=mean_absolute_error("baseline"),
        )
    return ModelResult(predictions.drop("baseline"), metrics)


def _compute_group_medians(df: DataFrame) -> DataFrame:
    """Return the prediction for each observed group, with the global median as ``baseline``."""
    train_seconds = when(col("row_role") == "train", floor("actual_seconds")).alias(
        "known"
    )
    group_prefixes = explode(
        array(*(F.slice("group", 1, n) for n in range(_FEATURE_COUNT + 1)))
    )
    # There are at most 7,141 distinct durations in whole seconds, so exact medians are cheap.
    medians = materialise(
        df.groupBy("group", train_seconds)
        .count()
        .withColumn("wider", group_prefixes)
        .groupBy("wider")
        .agg(
            sum_where(isnotnull("known"), "count").alias("sessions"),
            percentile("known", 0.5, col("count")).alias("median"),
        )
    )
    features_used = size("wider")
    eligible_medians = medians.filter(
        (col("sessions") >= _MIN_GROUP_SESSIONS) | (features_used == 0)
    )
    return (
        medians.filter(features_used == _FEATURE_COUNT)
        .select(col("wider").alias("group"))
        .withColumn("wider", group_prefixes)
        .join(broadcast(eligible_medians), "wider")
        .groupBy("group")
        .agg(
            max_by("median", features_used).alias("predicted_seconds"),
            min_by("median", features_used).alias("baseline"),
        )
    )
