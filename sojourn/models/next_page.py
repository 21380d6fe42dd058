"""Predict the next page in a session, for prefetching."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    size,
    struct,
    try_element_at,
)

from sojourn.analytics.navigation import session_paths
from sojourn.models.holdout import ModelResult, in_holdout, split_by_date
from sojourn.operators.joins import join_lookup
from sojourn.runtime import cached, materialise_with_totals


def predict_next_page(collection: DataFrame) -> ModelResult:
    """Predict the last page of each holdout session from the previous page.

    The prediction is that page's most frequent successor in the training data. If it has no
    successor, the prediction falls back to the most viewed page, which is also the baseline.
    """
    with split_by_date(session_paths(collection)) as sessions:
        transitions = (
            sessions.filter(~in_holdout())
            .select("path", posexplode("path").alias("index", "url"))
            .groupBy(get("path", col("index") - 1).alias("previous_url"), "url")
            .count()
        )
        with cached(transitions):
            page_counts = transitions.groupBy("url").agg(F.sum("count").alias("count"))
            most_viewed = lit(page_counts.agg(_most_frequent_url()).first()[0]).cast(
                "string"
            )
            successors = transitions.groupBy("previous_url").agg(
                _most_frequent_url().alias("successor")
            )
            test_examples = sessions.filter(in_holdout() & (size("path") >= 2)).select(
                "session_id",
                try_element_at("path", lit(-2)).alias("previous_url"),
                try_element_at("path", lit(-1)).alias("actual_url"),
            )
            predicted_url = coalesce("successor", most_viewed).alias("predicted_url")
            with_successors = join_lookup(
                test_examples, successors, "previous_url", "left"
            )
            predictions, scores = materialise_with_totals(
                with_successors.select(*test_examples.columns, predicted_url),
                test_rows=count("*"),
                hit_rate=_hit_rate(col("predicted_url")),
                baseline_hit_rate=_hit_rate(most_viewed),
            )
    return ModelResult(predictions, scores)


def _most_frequent_url() -> Column:
    return F.min(struct(-col("count"), "url"))["url"]


def _hit_rate(predicted_url: Column) -> Column:
    return avg(predicted_url.eqNullSafe(col("actual_url")).cast("int"))
