"""Predict which known users return within four weeks."""

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    floor,
    isnotnull,
    lit,
    log1p,
    when,
)

from sojourn.models.holdout import HOLDOUT_DAYS, ModelResult, split_by_date
from sojourn.operators.dedup import known_user_sessions
from sojourn.runtime import materialise, materialise_with_totals

_SCORE_BINS = 10_000


def predict_user_return(collection: DataFrame) -> ModelResult:
    """Predict the probability that each user seen before the holdout has a session within it.

    A logistic regression on recency and frequency is trained with a cutoff four weeks earlier,
    so that both its features and its labels predate the holdout.
    """
    user_days = known_user_sessions(collection).groupBy("user_id", "start_date").count()
    with split_by_date(user_days) as activity:
        examples, label_counts = materialise_with_totals(
            _build_user_examples(activity, -HOLDOUT_DAYS),
            users=count("*"),
            returned=count_if("returned"),
        )
        users = _build_user_examples(activity, 0).withColumn(
            "features", _feature_vector()
        )
        if 0 < label_counts["returned"] < label_counts["users"]:
            scored = _fit_logistic_regression(examples).transform(users)
        else:
            smoothed_rate = (label_counts["returned"] + 1) / (label_counts["users"] + 2)
            scored = users.withColumn("return_probability", lit(smoothed_rate))
        predictions = materialise(
            scored.drop("days_since_first", "recent_days", "features")
        )
    return ModelResult(predictions, {"auc": compute_roc_auc(predictions)})


def _build_user_examples(activity: DataFrame, cutoff_day: int) -> DataFrame:
    """Build user features from before ``cutoff_day`` and labels from the four weeks starting on it."""
    age = cutoff_day - col("day")
    past_age = when(age > 0, age)
    return (
        activity.groupBy("user_id")
        .agg(
            F.sum(when(age > 0, col("count"))).alias("past_sessions"),
            F.min(past_age).alias("days_since_last"),
            F.max(past_age).alias("days_since_first"),
            F.sum(exp(-past_age / HOLDOUT_DAYS)).alias("recent_days"),
            bool_or(age.between(1 - HOLDOUT_DAYS, 0)).alias("returned"),
        )
        .filter(isnotnull("past_sessions"))
    )


def _feature_vector() -> Column:
    feature_cols = (
        "past_sessions",
        "days_since_last",
        "days_since_first",
        "recent_days",
    )
    return array_to_vector(array(*map(log1p, feature_cols)))


def _fit_logistic_regression(examples: DataFrame) -> Model:
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=0.001, tol=0.01, predictionCol="return_probability"
    )
    label = col("returned").cast("double").alias("label")
    return regression.fit(examples.select(_feature_vector().alias("features"), label))


def compute_roc_auc(predictions: DataFrame) -> float | None:
    """Compute the ROC AUC of the return predictions, or return None if either class is missing.

    Scores are grouped into 10,000 bins to bound the data collected to the driver. Scores in the
    same bin count as ties.
    """
    bins = (
        predictions.groupBy(floor(col("return_probability") * _SCORE_BINS))
        .agg(count_if("returned"), count_if(~col("returned")))
        .collect()
    )
    concordant_pairs = total_pos = total_neg = 0
    for _, positives, negatives in sorted(bins):
        concordant_pairs += positives * (total_neg + negatives / 2)
        total_pos = total_pos + positives
        total_neg = total_neg + negatives
    return (
        concordant_pairs / (total_pos * total_neg) if total_pos and total_neg else None
    )
