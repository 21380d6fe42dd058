"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document gets a deterministic sampling hash (``draw``). A word budget is converted to a
threshold, and documents that hash below it are selected, so a smaller budget always selects a
subset of a larger one. A source whose target exceeds its size is upsampled over multiple *epochs*,
each with its own nested budget.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sojourn.llm.arrays import Words
from sojourn.llm.runtime import (
    quoted,
    materialize,
    materialize_with_totals,
    make_text_udf,
    text_or_empty,
)
from sojourn.operators.joins import join_lookup
from sojourn.operators.ordering import number_rows, with_sort_position

_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 10

Weights = Mapping[str | None, float] | Sequence[float]


def _source_key() -> Column:
    """Build a null-safe join key for ``source`` that sorts by code point, nulls last."""
    return struct(isnull("source").alias("unnamed"), col("source").alias("name"))


def _sample_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - _SAMPLE_HASH_BITS
    )


def _copy_count() -> Column:
    return size(F.filter("thresholds", lambda threshold: col("draw") < threshold))


@dataclass(frozen=True)
class Mix:
    """A sampling plan. ``sources`` holds each source's size, weight, target and thresholds."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    seed: int

    def decisions(self) -> DataFrame:
        """Return ``(doc_id, size, source_size, target, taken, copies, source)`` per document."""
        return join_lookup(self.sizes, self.sources, "source").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (_copy_count() * col("size")).alias("taken"),
            _copy_count().alias("copies"),
            col("source.name").alias("source"),
        )

    def rows(self) -> DataFrame:
        """Return the mixed corpus, with one full row per sampled copy of each document."""
        hashed_df = self.docs.select(
            _source_key().alias("source"),
            _sample_hash(self.seed).alias("draw"),
            struct(*map(quoted, self.docs.columns)).alias("row"),
        )
        joined_df = join_lookup(
            hashed_df, self.sources.select("source", "thresholds"), "source"
        )
        return joined_df.select(inline(array_repeat("row", _copy_count())))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the word count of ``docs``, allocated to sources by weight.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    cycled over the sources in code point order. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed to the other sources by weight. Each source's
    sample is within half a document of its target, regardless of partitioning.

    Null is treated as a separate source and sorts last. Null text has size 0. Rows with the same id
    and text, including null ids, get the same sampling decision. Other columns do not affect
    sampling. Empty input produces an empty mix.
    """
    count_words = make_text_udf(
        docs.sparkSession, lambda texts: pa.array(Words.of(texts).counts), "long"
    )
    sizes_df, totals = materialize_with_totals(
        docs.select(
            "doc_id",
            _source_key().alias("source"),
            count_words(text_or_empty()).alias("size"),
            _sample_hash(seed).alias("draw"),
        ),
        words=zeroifnull(F.sum("size")),
    )
    sources_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_df = materialize(_with_weights(sources_df, weights))
    targets_df = _with_targets(weighted_df, share * totals["words"], max_epochs)

    epochs = explode(sequence(lit(0), lit(max(math.ceil(max_epochs) - 1, 0))))
    budgets_df = targets_df.withColumn("tier", epochs).withColumn(
        "budget", col("target") - col("tier") * col("source_size")
    )
    thresholds_by_source = budget_thresholds(sizes_df, budgets_df).groupBy("source")
    thresholds_df = thresholds_by_source.agg(
        sort_array(collect_list("threshold")).alias("thresholds")
    )
    return Mix(
        docs,
        sizes_df,
        materialize(targets_df.join(thresholds_df, "source").hint("rebalance")),
        seed,
    )


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources_df.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        keyed_df = weights_df.withColumn("source", _source_key())
        return sources_df.join(keyed_df, "source", "left").fillna(0.0, "weight")
    ordered_df = with_sort_position(sources_df, ["source"], "position")
    numbered_df = number_rows(ordered_df, [], "position", "number")
    weight = lit([float(weight) for weight in weights])[
        (col("number") - 1) % len(weights)
    ]
    return numbered_df.select("source", "source_size", weight.alias("weight"))


def _with_targets(sources_df: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count using water-filling allocation.

    Increases the words per unit of weight until the capped targets sum to the budget.
    """
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap < words_per_weight * col("weight")
        capped_words, uncapped_weight = sources_df.agg(
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_words_per_weight = (
            (budget - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", least(cap, words_per_weight * col("weight"))
            )
        words_per_weight = next_words_per_weight


def budget_thresholds(sizes_df: DataFrame, budgets_df: DataFrame) -> DataFrame:
    """Find, for each budget, the hash threshold whose sample is closest to it in word count.

    ``sizes_df`` has ``(source, draw, size)``. ``budgets_df`` has
    ``(source, source_size, tier, budget)``, with any number of tiers per source. Returns
    ``(source, tier, threshold)``; documents with ``draw < threshold`` are selected.

    Each pass sums word counts by source and hash bucket, and finds the bucket where the running
    total crosses the budget. The next pass refines only that bucket, until it holds a single hash.
    """
    is_partial = (col("budget") > 0) & (col("budget") < col("source_size"))
    trivial_threshold = when(col("budget") > 0, 1 << _SAMPLE_HASH_BITS).otherwise(0)
    resolved_df = budgets_df.filter(~is_partial).select(
        "source", "tier", trivial_threshold.alias("threshold")
    )
    pending_df = budgets_df.filter(is_partial).withColumn("bucket", lit(0).cast("long"))

    has_single_hash = col("lowest") == col("highest")
    nearest_threshold = col("lowest") + (2 * col("budget") >= col("words")).cast("long")
    for remaining_bits in range(_SAMPLE_HASH_BITS, 0, -_BITS_PER_LEVEL):
        boundaries_df, totals = materialize_with_totals(
            _boundary_buckets(sizes_df, pending_df, remaining_bits),
            unsettled=count_if(~has_single_hash),
        )
        resolved_df = resolved_df.union(
            boundaries_df.filter(has_single_hash).select(
                "source", "tier", nearest_threshold
            )
        )
        pending_df = boundaries_df.filter(~has_single_hash)
        if not totals["unsettled"]:
            break
    return resolved_df


def _boundary_buckets(
    sizes_df: DataFrame, budgets_df: DataFrame, remaining_bits: int
) -> DataFrame:
    """Return the sub-bucket where each budget is exhausted, and the budget remaining for it."""
    candidates_df = join_lookup(
        sizes_df.withColumn("bucket", shiftright("draw", remaining_bits)),
        budgets_df.select("source", "bucket", "tier", "budget"),
        ["source", "bucket"],
    )
    sub_bucket = shiftright("draw", remaining_bits - _BITS_PER_LEVEL).alias("bucket")
    histogram_df = candidates_df.groupBy("source", "tier", "budget", sub_bucket).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source", "tier").orderBy("bucket")
    )
    remaining_df = histogram_df.withColumn(
        "budget", col("budget") - (cumulative_words - col("words"))
    )
    return remaining_df.filter((col("budget") >= 0) & (col("budget") < col("words")))
