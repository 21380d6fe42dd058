"""Exact top-k inner product search using score-at-a-time traversal of impact-ordered postings.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task indexes
one shard and runs one query block against it; Spark then takes each query's top k across shards.

In the index, rows whose values in one dimension fall into the same quantization bin form a
*segment*. A query scans segments by descending impact and terminates early once its score bounds
leave only a few top-k candidates. Those are rescored exactly (based on Anh and Moffat, "Pruned
Query Evaluation Using Pre-Computed Impacts", 2006).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
)

from sojourn.llm.arrays import run_bounds
from sojourn.llm.runtime import prepare_python_tasks, materialize_and_count
from sojourn.operators.ordering import top_per_group

_SHARD_ROWS = 8192
_BLOCK_QUERIES = 4096
_IMPACT_LEVELS = 64

# Check for early termination after scanning these fractions of the postings. Stopping requires
# pruning all but ``_RESCORED_SHARE`` of the rows.
_EARLY_TERMINATION_CHECKPOINTS = (0.6, 0.75, 0.9)
_RESCORED_SHARE = 0.1

# Inner products of vectors up to this squared norm fit in 64 bits.
_MAX_SQUARED_NORM = 9e18


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``(vec_id, vector)``, mapping each ``embedding`` value ``x`` to ``floor(scale * x)``.

    Drops rows with a null id, a null vector, a null or non-finite component, or a norm large
    enough that scores could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    valid_df = embeddings.filter(
        isnotnull("vec_id") & (squared_norm <= _MAX_SQUARED_NORM)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


class ImpactIndex:
    """An inverted index over one shard, with one segment per dimension and quantization bin."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        sorted_rows = np.argsort(vectors.T, axis=1, kind="stable")
        values = np.take_along_axis(vectors.T, sorted_rows, axis=1)
        bin_widths = (values[:, -1:] - values[:, :1]) // _IMPACT_LEVELS + 1
        dimensions = np.repeat(np.arange(vectors.shape[1]), len(ids))
        bounds = run_bounds(dimensions, (values // bin_widths).ravel())
        self.postings = np.split(sorted_rows.ravel(), bounds[1:-1])
        self.sizes = np.diff(bounds)
        self.dimensions = dimensions[bounds[:-1]]
        self.first_segments = run_bounds(self.dimensions)[:-1]
        self.lowest = values.ravel()[bounds[:-1]].astype(float)
        self.highest = values.ravel()[bounds[1:] - 1].astype(float)

    def possible_members(self, query: np.ndarray, query_id: int, k: int) -> np.ndarray:
        """Return candidate row indices guaranteed to include the query's top ``k`` and any ties."""
        is_self_match = self.ids == query_id
        if len(self.ids) - is_self_match.sum() <= k:
            return np.flatnonzero(~is_self_match)

        # A segment's impact is an upper bound on its contribution to the score of any of its rows.
        query_weights = query[self.dimensions]
        impacts = np.maximum(query_weights * self.lowest, query_weights * self.highest)
        scan_order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        cumulative_postings = np.cumsum(self.sizes[scan_order])
        checkpoints = np.searchsorted(
            cumulative_postings,
            np.multiply(
                _EARLY_TERMINATION_CHECKPOINTS, cumulative_postings.max(initial=0)
            ),
        )
        rounding_tolerance = (
            np.abs(impacts).max() * len(query) ** 2 * np.finfo(float).eps
        )

        partial_scores = np.where(is_self_match, -np.inf, 0.0)
        remaining_impacts = np.maximum(impacts, 0)
        for batch in np.split(scan_order, checkpoints):
            if len(batch):
                rows = np.concatenate(
                    [self.postings[segment] for segment in batch.tolist()]
                )
                np.add.at(
                    partial_scores, rows, np.repeat(impacts[batch], self.sizes[batch])
                )
                remaining_impacts[batch] = 0
            # `threshold` is a lower bound on the k-th best score. Each row can gain from at most
            # one segment per dimension.
            top_rows = np.argpartition(partial_scores, -k)[-k:]
            threshold = (self.vectors[top_rows] @ query).min()
            max_gain = (
                np.maximum.reduceat(remaining_impacts, self.first_segments).sum()
                + rounding_tolerance
            )
            candidates = np.flatnonzero(partial_scores >= threshold - max_gain)
            if len(candidates) <= max(k, _RESCORED_SHARE * len(partial_scores)):
                break
        return candidates

    def search(
        self, query: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows."""
        candidates = self.possible_members(query, query_id, k)
        ids = self.ids[candidates]
        scores = self.vectors[candidates] @ query
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]


def _to_matrix(table: pa.Table, min_width: int = 1) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _search_shard(shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(shard) and len(queries):
        index = ImpactIndex(shard["vec_id"].to_numpy(), _to_matrix(shard))
        width = index.vectors.shape[1]
        for query_id, query in zip(
            queries["vec_id"].to_numpy(), _to_matrix(queries, width)[:, :width]
        ):
            ids, scores = index.search(query, query_id, k)
            results.append(np.stack((np.full(len(ids), query_id), ids, scores)))
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    rows_per_shard: int = _SHARD_ROWS,
    queries_per_block: int = _BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``(query_id, rank, vec_id, score)``.

    Both inputs come from ``quantize_embeddings``. Ties are broken by ascending ``vec_id``, and rows
    with the query's own id are excluded. Shorter vectors are zero-padded. Duplicate candidates are
    ranked separately; queries are deduplicated by id, keeping the lexicographically largest vector.
    The result is empty if there are no queries or no candidates.
    """
    prepare_python_tasks(vectors.sparkSession)
    # Shard by row position to avoid skew from duplicate ids or vectors. Materialize the positions
    # so that they are stable across task retries.
    vectors, row_count = materialize_and_count(
        vectors.select(
            "vec_id", "vector", monotonically_increasing_id().alias("position")
        )
    )
    queries, query_count = materialize_and_count(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    num_shards = max(1, math.ceil(row_count / rows_per_shard))
    num_blocks = max(1, math.ceil(query_count / queries_per_block))

    def hash_partition(num_partitions: int, key: str) -> Column:
        return pmod(F.hash(key), lit(num_partitions))

    def replicate(num_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(num_partitions - 1)))

    def group_by_shard_and_block(df: DataFrame, shard: Column, block: Column):
        assigned_df = df.select(
            "vec_id", "vector", shard.alias("shard"), block.alias("block")
        )
        return assigned_df.groupBy("shard", "block")

    shard_results_df = (
        group_by_shard_and_block(
            vectors, hash_partition(num_shards, "position"), replicate(num_blocks)
        )
        .cogroup(
            group_by_shard_and_block(
                queries, replicate(num_shards), hash_partition(num_blocks, "vec_id")
            )
        )
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k),
            "query_id long, vec_id long, score long",
        )
    )
    top_k_df = top_per_group(
        shard_results_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")
