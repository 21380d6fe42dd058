"""Graph algorithms implemented as iterative joins.

Adjacency lists are never collected: high-degree nodes are reduced by partial aggregation, and
their joins are split across tasks. Each iteration is materialised to truncate the query plan
and limit recomputation after an executor failure.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from sojourn.operators.dedup import deduplicate_by_key
from sojourn.operators.joins import join_lookup
from sojourn.runtime import cached, materialise, materialise_with_totals

_EDGES_PER_SHARD = 100_000
_EDGES_PER_TASK = 2_000_000

# Most searches finish within the first few steps. Deeper searches apply path doubling every few
# steps, provided the self-join stays within a fixed row limit.
_STEPS_BEFORE_DOUBLING = 12
_STEPS_PER_DOUBLING = 4
_MAX_JOINED_JUMPS = 20_000_000


def page_rank(
    edges: DataFrame,
    damping: float,
    iterations: int,
    edges_per_shard: int = _EDGES_PER_SHARD,
) -> DataFrame:
    """Run weighted PageRank for a fixed number of iterations and return ``(node, score)``.

    ``edges`` has ``(source, target, weight)`` and must include a zero-weight self-loop per node.
    The self-loops define the node set and keep every node in each iteration's result.

    Edges are partitioned once, with high-degree nodes salted across shards, so each iteration
    shuffles only scores.
    """
    is_self_loop = col("source") == col("target")
    source_stats = edges.groupBy("source").agg(
        F.sum("weight").alias("total"),
        ceil(count("*") / edges_per_shard).alias("shards"),
    )
    sharded_edges, counts = materialise_with_totals(
        join_lookup(edges, source_stats, "source").select(
            "source",
            "target",
            (damping * zeroifnull(try_divide("weight", "total"))).alias("share"),
            pmod(xxhash64("target"), "shards").alias("shard"),
            when(is_self_loop, col("shards")).alias("own_shards"),
        ),
        nodes=count_if(is_self_loop),
        edges=count("*"),
    )
    node_count = max(counts["nodes"], 1)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, counts["edges"] // _EDGES_PER_TASK)

    # A node's score is the sum of its incoming contributions plus an equal share of the remaining
    # rank: the teleport probability and the rank held by dangling nodes.
    nodes = sharded_edges.filter(is_self_loop).select(
        "source", col("own_shards").alias("shards")
    )
    score = lit(1 / node_count)
    shard_ids = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    contribution_sum = F.sum(col("share") * col("score")).alias("received")
    with cached(
        sharded_edges.repartition(num_partitions, "source", "shard")
    ) as sharded_edges:
        for _ in range(iterations):
            nodes, totals = materialise_with_totals(
                nodes.select("source", shard_ids, score.alias("score"))
                .join(sharded_edges, ["source", "shard"])
                .groupBy(col("target").alias("source"))
                .agg(contribution_sum, F.max("own_shards").alias("shards")),
                total=zeroifnull(F.sum("received")),
            )
            score = col("received") + (1 - totals["total"]) / node_count
    return nodes.select(col("source").alias("node"), score.alias("score"))


def breadth_first_search(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(node, depth, parent)`` for every node reachable from ``roots``.

    ``edges`` has ``(source, target)``. ``parent`` is the smallest predecessor at the previous depth.
    There is no depth limit. To avoid one iteration per page on long chains, such as a crawled
    archive, deep searches use path doubling: they advance ``stride`` levels at a time using
    precomputed shortest paths of up to that many edges.
    """
    null_parent = lit(None).cast(roots.schema["node"].dataType).alias("parent")
    visited = new_nodes = materialise(
        roots.select("node", lit(0).alias("depth"), null_parent)
    )
    paths = edges.select("source", "target").withColumns(
        {"length": lit(1), "parent": col("source")}
    )
    shortest = F.min(struct((col("depth") + col("length")).alias("depth"), "parent"))
    depth, stride = 0, 1
    for step in itertools.count(1):
        frontier = (
            new_nodes.filter(col("depth") == depth)
            .drop("parent")
            .toDF("source", "depth")
        )
        depth += stride
        new_nodes, stats = materialise_with_totals(
            paths.join(frontier, "source")
            .groupBy(col("target").alias("node"))
            .agg(shortest["depth"].alias("depth"), shortest["parent"].alias("parent"))
            .join(visited, "node", "left_anti"),
            deepest=F.max("depth"),
        )
        visited = visited.union(new_nodes)
        if stats["deepest"] != depth:
            return visited
        if step >= _STEPS_BEFORE_DOUBLING and step % _STEPS_PER_DOUBLING == 0:
            visited = materialise(visited)
            paths = materialise(
                paths.join(visited, col("target") == col("node"), "left_anti")
            )
            if _count_joinable_pairs(paths) <= _MAX_JOINED_JUMPS:
                paths = materialise(_double_paths(paths))
                stride = 2 * stride


def _count_joinable_pairs(paths: DataFrame) -> float:
    """Compute the row count of the path self-join from node degrees, without running the join."""
    in_degrees = paths.groupBy("target").count().toDF("node", "ending")
    out_degrees = paths.groupBy("source").count().toDF("node", "beginning")
    pair_count = F.sum(col("ending").cast("double") * col("beginning"))
    return in_degrees.join(out_degrees, "node").agg(pair_count).first()[0] or 0


def _double_paths(paths: DataFrame) -> DataFrame:
    """Return the shortest path per node pair that can be built from one or two input paths."""
    prefixes = paths.drop("parent").toDF("origin", "source", "before")
    extended_paths = prefixes.join(paths, "source").select(
        "origin", "target", col("before") + col("length"), "parent"
    )
    return deduplicate_by_key(
        paths.union(extended_paths),
        ["source", "target"],
        order=struct("length", "parent"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each integer node to the smallest node in its component, as ``(node, root)``.

    ``edges`` has undirected ``(source, target)`` pairs. Roots have no row of their own. This is the
    alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which converges in few iterations even for long chains.
    """
    pairs = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("node"),
        least("source", "target").alias("root"),
    )
    # Every update lowers an endpoint ID or removes an edge, so unchanged totals imply convergence.
    aggregates = {
        "edges": count("*"),
        "ends": F.sum(col("node").cast("decimal(20)") + col("root")),
    }
    pairs, totals = materialise_with_totals(pairs.distinct(), **aggregates)
    previous_totals = None
    while totals["edges"] and totals != previous_totals:
        previous_totals = totals
        pairs, totals = materialise_with_totals(
            _small_star(_large_star(pairs)), **aggregates
        )
    return pairs


def _min_neighbours(pairs: DataFrame, join_key: str) -> DataFrame:
    return pairs.groupBy(col("node").alias(join_key)).agg(F.min("root").alias("lowest"))


def _large_star(pairs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = join_lookup(pairs, _min_neighbours(pairs, "root"), "root", "left")
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(pairs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    joined_df = join_lookup(pairs, _min_neighbours(pairs, "node"), "node")
    return joined_df.select(
        child_node.alias("node"), col("lowest").alias("root")
    ).distinct()
