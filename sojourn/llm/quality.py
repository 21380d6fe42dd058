"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's *strength* is a weighted sum of its text features. Under the model, one document is
preferred to another with probability ``sigmoid(difference of strengths)``, so the weights minimize
the logistic loss on the feature differences of preference pairs. Strengths only define a ranking;
the acceptance threshold is a quantile of the strengths across the whole corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, floor, isnotnull, xxhash64

from sojourn.llm.arrays import to_list_array
from sojourn.llm.runtime import materialize, make_text_udf, text_or_empty
from sojourn.llm.text_features import text_statistics

MAX_TRAINING_ROWS = 20_000
ACCEPTANCE_THRESHOLD = 0.3

_PAIRS_PER_ROW = 4
_RIDGE_PENALTY = 0.1
_MAX_NEWTON_STEPS = 40

# Training runs in a single process, so copy features for only this many rows or pairs at a time.
_BLOCK_ROWS = 512

# Each statistic is encoded as one ramp feature per interval between these training set quantiles.
_KNOT_QUANTILES = (0, 0.02, 0.1, 0.5, 0.9, 0.98, 1)

# Bin width of the strength histogram. Ramp features are bounded, so the number of bins is too.
_BIN_WIDTH = 1 / 256


@dataclass(frozen=True)
class Ranker:
    """A linear model over ramp features; ``knots`` has one row of breakpoints per statistic."""

    knots: np.ndarray
    weights: np.ndarray

    def strengths(self, statistics: np.ndarray) -> np.ndarray:
        # Sum per row: a matrix product would round identical texts differently across batches.
        blocks = np.array_split(statistics, len(statistics) // _BLOCK_ROWS + 1)
        return np.hstack(
            [
                (_ramp_features(rows, self.knots) * self.weights).sum(axis=1)
                for rows in blocks
            ]
        )

    def strength(self, docs: DataFrame) -> Column:
        """Return the strength of each row of ``docs``, which depends only on its full text."""
        strength_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: pa.array(self.strengths(text_statistics(texts))),
            "double",
        )
        return strength_udf(text_or_empty())


def _ramp_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each statistic as one piecewise linear ramp per interval, scaled by its full range."""
    ramps = np.clip(statistics[:, :, None], knots[:, :-1], knots[:, 1:], order="C")
    ramps -= knots[:, :-1]
    ramps /= np.maximum(knots[:, -1:] - knots[:, :1], 1e-9)
    return ramps.reshape(len(statistics), knots[:, 1:].size)


def fit_preferences(
    statistics: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> Ranker:
    """Fit a ranker on pairs of row indices using Newton's method. With no pairs, all texts tie."""
    knot_samples = statistics if len(statistics) else np.zeros((1, statistics.shape[1]))
    knots = np.quantile(knot_samples, _KNOT_QUANTILES, axis=0).T
    features = _ramp_features(statistics, knots)
    weights = np.zeros(features.shape[1])

    def compute_loss(trial_weights: np.ndarray) -> float:
        strengths = features @ trial_weights
        log_loss = np.logaddexp(0, strengths[losers] - strengths[winners]).sum()
        return log_loss + _RIDGE_PENALTY / 2 * trial_weights @ trial_weights

    for _ in range(_MAX_NEWTON_STEPS):
        gradient = _RIDGE_PENALTY * weights
        hessian = _RIDGE_PENALTY * np.eye(len(weights))
        for start in range(0, len(winners), _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            differences = features[winners[block]] - features[losers[block]]
            error_prob = np.exp(-np.logaddexp(0, differences @ weights))
            gradient -= error_prob @ differences
            differences *= np.sqrt(error_prob * (1 - error_prob))[:, None]
            hessian += differences.T @ differences
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-4:
            break
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    return Ranker(knots, weights)


def preference_pairs(
    is_positive: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Randomly pair positive and negative rows. The pair count is linear in the number of rows."""
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    num_pairs = (
        _PAIRS_PER_ROW * len(is_positive) if len(positives) and len(negatives) else 0
    )
    return np.resize(positives, num_pairs), np.random.default_rng(seed).permutation(
        np.resize(negatives, num_pairs)
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted ranker with the sorted strengths of its positive and negative training rows."""

    ranker: Ranker
    good: np.ndarray
    bad: np.ndarray

    def threshold(
        self, strengths: DataFrame, reject_share: float | None = None
    ) -> float:
        """Return the ``reject_share`` quantile of ``strength``, using a histogram of all rows.

        Ties are never split; fewer rows are rejected instead. If ``reject_share`` is None, use the
        threshold that misclassifies the fewest training rows, breaking ties by the widest margin.
        """
        histogram = (
            strengths.groupBy(floor(col("strength") / _BIN_WIDTH)).count().collect()
        )
        if not histogram:
            return 0.0
        bins, counts = np.array(sorted(histogram)).T
        midpoints = (bins[:-1] + 1 + bins[1:]) / 2
        quantiles = (
            np.concatenate(([bins[0] - 1], midpoints, [bins[-1] + 2])) * _BIN_WIDTH
        )
        if reject_share is None:
            errors = np.searchsorted(self.good, quantiles) - np.searchsorted(
                self.bad, quantiles
            )
            gaps = np.diff(bins, prepend=-np.inf, append=np.inf)
            return float(quantiles[np.lexsort((-gaps, errors))[0]])
        cdf = np.cumsum(counts) / counts.sum()
        return float(quantiles[np.searchsorted(cdf, reject_share, "right")])

    def scores(self, docs: DataFrame, reject_share: float | None = None) -> DataFrame:
        """Return ``(doc_id, strength, score, accepted)`` per row, keeping duplicates and null ids.

        ``score`` is the probability of being preferred to a baseline, calibrated so that the
        strength threshold maps to ``ACCEPTANCE_THRESHOLD``. Null texts are scored as empty strings.
        """
        strengths = materialize(
            docs.select("doc_id", self.ranker.strength(docs).alias("strength"))
        )
        score = _score(col("strength"), self.threshold(strengths, reject_share))
        return strengths.withColumns(
            {"score": score, "accepted": score >= ACCEPTANCE_THRESHOLD}
        )

    def accepted(self, docs: DataFrame, reject_share: float | None = None) -> DataFrame:
        """Filter to the rows that ``scores`` accepts. Texts are scored twice but never shuffled."""
        strength = self.ranker.strength(docs)
        threshold = self.threshold(
            docs.select(strength.alias("strength")), reject_share
        )
        return docs.filter(_score(strength, threshold) >= ACCEPTANCE_THRESHOLD)


def _score(strength: Column, threshold: float) -> Column:
    baseline = threshold - math.log(ACCEPTANCE_THRESHOLD / (1 - ACCEPTANCE_THRESHOLD))
    return 1 / (1 + exp(baseline - strength))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a model on ``(doc_id, quality)`` labels to rank quality 1 documents above quality 0.

    Training uses at most ``max_rows`` labeled documents, sampled by a hash of their ids. Null
    labels, null ids and ids with conflicting labels are ignored, and duplicate rows count once.
    With only one label class, the model always predicts it; with no labels, it accepts everything.
    """
    sampled_labels = (
        labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter(col("label") == col("highest"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"))
        .limit(max_rows)
    )
    statistics_udf = make_text_udf(
        docs.sparkSession, _statistics_as_lists, "array<double>"
    )
    sample = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", statistics_udf(text_or_empty()).alias("statistics"))
        .distinct()
        .orderBy(xxhash64("doc_id", "statistics"))
        .limit(max_rows)
        .toArrow()
    )
    num_statistics = text_statistics(pa.array([""])).shape[1]
    statistics = (
        sample["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_statistics)
    )
    is_positive = sample["label"].to_numpy() == 1
    ranker = fit_preferences(statistics, *preference_pairs(is_positive))
    strengths = ranker.strengths(statistics)
    return QualityModel(
        ranker, np.sort(strengths[is_positive]), np.sort(strengths[~is_positive])
    )


def _statistics_as_lists(texts: pa.Array) -> pa.Array:
    statistics = text_statistics(texts)
    return to_list_array(
        statistics.ravel(), np.arange(len(texts) + 1) * statistics.shape[1]
    )
