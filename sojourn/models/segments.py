"""Group users into behavioural segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    zeroifnull,
)

from sojourn.functions.agents import device_type
from sojourn.functions.paths import length
from sojourn.models.holdout import ModelResult
from sojourn.operators.dedup import known_user_sessions, session_seconds
from sojourn.runtime import materialise_with_totals

_SKEWED_FEATURES = ("total_sessions", "mean_seconds", "mean_pages", "mean_actions")

# A standard deviation below this is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-12


def build_user_features(collection: DataFrame) -> DataFrame:
    """Compute each user's session count, mobile share, and mean duration, pages and actions."""
    sessions = known_user_sessions(
        collection,
        session_seconds(),
        length(col("pages_visited")).alias("pages"),
        length(col("actions")).alias("actions"),
        (device_type() == "Mobile").cast("int").alias("mobile"),
    )
    total_seconds = F.sum(greatest("seconds", lit(0))).cast("double")
    return sessions.groupBy("user_id").agg(
        count("*").alias("total_sessions"),
        (total_seconds / count("*")).alias("mean_seconds"),
        avg("pages").alias("mean_pages"),
        avg("actions").alias("mean_actions"),
        avg("mobile").alias("mobile_share"),
    )


def segment_users(
    collection: DataFrame, num_segments: int = 5, seed: int = 1
) -> ModelResult:
    """Cluster users with k-means on standardised features, log-transforming skewed ones first.

    The score is the fraction of feature variance not explained by the segments.
    """
    features = {name: log1p(name) for name in _SKEWED_FEATURES}
    features["mobile_share"] = col("mobile_share")
    users, stats = materialise_with_totals(
        build_user_features(collection),
        users=count("*"),
        **{f"{name}_mean": avg(feature) for name, feature in features.items()},
        **{
            f"{name}_spread": zeroifnull(stddev_pop(feature))
            for name, feature in features.items()
        },
    )
    scaled_features = [
        (feature - stats[f"{name}_mean"]) / stats[f"{name}_spread"]
        for name, feature in features.items()
        if stats[f"{name}_spread"] > _MIN_SPREAD
    ]
    if not scaled_features:
        return ModelResult(
            users.withColumn("segment", lit(0)), {"unexplained_share": None}
        )

    user_vectors = users.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, tol=0.02, predictionCol="segment").fit(
        user_vectors
    )
    unexplained = model.summary.trainingCost / (stats["users"] * len(scaled_features))
    return ModelResult(
        model.transform(user_vectors).drop("features"),
        {"unexplained_share": unexplained},
    )
