"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Two texts share an edge if the probability Jaccard similarity of their weighted word shingles meets
a threshold, and a cluster is a connected component. Identical texts collapse into one node. Nodes
whose signatures match in a band share an LSH bucket, and are compared in two passes:

1. Each node is verified against one of its bucket leaders. This takes linear time and already
   merges most of a large group of near duplicates.
2. In buckets that still contain multiple clusters, all cross-cluster pairs are filtered by
   signature in bounded-size tiles, and the remaining candidates are verified. Bucket sizes are not
   capped, and individual pairs are never shuffled: each node carries a list of its candidates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode,
    first,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sha2,
    signum,
    size,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from sojourn.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    expand_ranges,
    run_bounds,
)
from sojourn.llm.prob_minhash import ExactSimilarityScorer, Shingles, compute_signatures
from sojourn.llm.runtime import (
    broadcast_if_small,
    quoted,
    materialize,
    materialize_and_count,
    materialize_with_totals,
    make_text_udf,
    text_or_empty,
)
from sojourn.operators.graphs import connected_components
from sojourn.operators.joins import join_lookup

# Buckets are split into blocks of about this many bytes of text, with a limit on nodes per block.
_BLOCK_BYTES = 8 << 20
_BLOCK_NODES = 512

# Buckets a node must share with a leader in the first pass; chance collisions rarely exceed one.
_LEADER_BUCKETS = 3

# Prune pairs whose estimated similarity is this many standard deviations below the threshold.
_SCREEN_DEVIATIONS = 5

_MIN_ROWS_PER_TASK = 256
_PAIRS_PER_STEP = 1 << 14
_SHINGLES_PER_STEP = 1 << 20
_ROUNDING = 1e-9

_BATCH_KEYS = ["task", "pack"]
_REQUEST_SCHEMA = "tile long, node long, root long, load long, partners array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH parameters. The defaults miss one in 200,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 5

    @property
    def _shifts(self) -> np.ndarray:
        return np.arange(self.band_registers) * self._register_bits

    @property
    def _register_bits(self) -> int:
        return min(16, 63 // self.band_registers)

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's signature as one integer per band, packing its registers' low bits."""
        shingles = Shingles.of(texts, self.shingle_words)
        registers = compute_signatures(shingles, self.bands * self.band_registers).view(
            np.int64
        )
        low_bits = registers.reshape(-1, self.band_registers) & (
            (1 << self._register_bits) - 1
        )
        packed = (low_bits << self._shifts).sum(axis=1)
        return to_list_array(packed, np.arange(len(texts) + 1) * self.bands)

    def registers(self, bands: np.ndarray) -> np.ndarray:
        unpacked = (bands[:, :, None] >> self._shifts) & (
            (1 << self._register_bits) - 1
        )
        return unpacked.astype(np.uint16).reshape(len(bands), -1)

    @property
    def plausible_agreement(self) -> float:
        """The matching register count below which a pair is very unlikely to meet the threshold."""
        expected = self.bands * self.band_registers * self.threshold
        return expected - _SCREEN_DEVIATIONS * math.sqrt(
            expected * (1 - self.threshold)
        )


def _digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def near_duplicate_classes(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = _BLOCK_NODES,
) -> DataFrame:
    """Return the cluster assignment ``(doc_id, class_id, class_size, kept)`` for every row.

    ``class_id`` is the smallest id in the cluster, and is null only if all its ids are null. A text
    shorter than a shingle matches only texts with the same words, so all null, empty and blank
    texts form one cluster. Duplicate rows are each counted and returned. Other columns are ignored,
    and empty input produces empty output.
    """
    return _classify(docs, config, block_nodes).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unchanged row, with the smallest id, per ``near_duplicate_classes`` cluster."""
    duplicates = materialize(
        _classify(docs, config, _BLOCK_NODES, "root").filter(col("class_size") > 1)
    )
    canonical = (
        duplicates.filter("kept")
        .groupBy("root")
        .agg(F.min("digest").alias("kept_digest"))
    )
    is_canonical = (col("digest") == col("kept_digest")).alias("stays")
    decisions, num_decisions = materialize_and_count(
        join_lookup(duplicates, canonical, "root")
        .select("digest", "class_id", is_canonical)
        .distinct()
    )
    rows = docs.select(_digest(), struct(*map(quoted, docs.columns)).alias("row"))
    flagged = rows.join(broadcast_if_small(decisions, num_decisions), "digest", "left")
    singletons = flagged.filter(isnull("stays"))
    representatives = flagged.filter(
        col("stays") & equal_null("row.doc_id", "class_id")
    )
    return singletons.union(representatives.dropDuplicates(["digest"])).select("row.*")


def _classify(
    docs: DataFrame, config: SimilarityConfig, block_nodes: int, *extra_cols: str
) -> DataFrame:
    signature_udf = make_text_udf(docs.sparkSession, config.sign, "array<long>")
    load_bytes = greatest(
        octet_length(text_or_empty()), lit(_BLOCK_BYTES // block_nodes)
    )
    rows = materialize(
        docs.select(
            "doc_id",
            _digest(),
            least(load_bytes, lit(_BLOCK_BYTES)).cast("long").alias("load"),
            signature_udf(text_or_empty()).alias("bands"),
        )
    )
    nodes = materialize(
        rows.groupBy("digest", "load")
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("bands").alias("bands"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = materialize(_bucket_members(nodes))
    texts = materialize(_get_member_texts(members, nodes, docs))

    roots = connected_components(
        _verify_candidates(_leader_requests(members), texts, config)[0]
    )
    candidates = _screen_buckets(_with_roots(members, roots), nodes, config)
    edges, num_edges = _verify_candidates(candidates, texts, config)
    if num_edges:
        roots = connected_components(edges.union(roots))

    clustered_nodes = materialize(_with_roots(nodes.drop("bands"), roots))
    clusters = clustered_nodes.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size")
    )
    cluster_by_digest = join_lookup(
        clustered_nodes.select("digest", "root"), clusters, "root"
    )
    is_canonical = equal_null("doc_id", "class_id").alias("kept")
    assignments = join_lookup(
        rows.select("doc_id", "digest"), cluster_by_digest, "digest"
    )
    return assignments.select(
        "doc_id", "class_id", "class_size", is_canonical, "digest", *extra_cols
    )


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return join_lookup(rows, roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``(band, leader, node, load)`` for buckets with more than one node.

    A bucket is keyed by its band and its leader, the smallest node id in it.
    """
    banded = nodes.select("node", "load", posexplode("bands").alias("band", "value"))
    shared_buckets = (
        banded.groupBy("band", "value")
        .agg(F.min("node").alias("leader"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    return join_lookup(banded, shared_buckets, ["band", "value"]).select(
        "band", "leader", "node", "load"
    )


def _get_member_texts(
    members: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    member_digests, num_members = materialize_and_count(
        nodes.select("node", "digest").join(members.select("node").distinct(), "node")
    )
    texts = docs.select(_digest(), text_or_empty().alias("text"))
    matched = texts.join(broadcast_if_small(member_digests, num_members), "digest")
    return matched.select("node", "text").distinct()


def _leader_requests(members: DataFrame) -> DataFrame:
    """Generate candidates by pairing each node with the leader of the most buckets it is in."""
    best_leaders = (
        members.filter(col("node") != col("leader"))
        .groupBy("node", "load", "leader")
        .count()
        .filter(col("count") >= _LEADER_BUCKETS)
        .groupBy(col("node").alias("tile"), "load")
        .agg(max_by("leader", "count").alias("leader"))
    )
    pair_nodes = best_leaders.withColumn("node", explode(array("tile", "leader")))
    partners = when(col("node") == col("tile"), array("leader")).alias("partners")
    return pair_nodes.select(
        "tile", "node", col("node").alias("root"), "load", partners
    )


def _pack(rows: DataFrame) -> tuple[DataFrame, int]:
    """Assign whole tiles to tasks, then to batches of about one block. Also return the task count.

    Tiles are range partitioned, since hash partitioning can put several large tiles in one task.
    """
    rows, totals = materialize_with_totals(
        rows, rows=count("*"), load=zeroifnull(F.sum("load"))
    )
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = min(shuffle_partitions, totals["rows"] // _MIN_ROWS_PER_TASK + 1)
    batch_id = pmod(
        xxhash64("tile"), lit(totals["load"] // num_tasks // _BLOCK_BYTES + 1)
    )
    partitioned = rows.repartitionByRange(num_tasks, "tile")
    return (
        materialize(
            partitioned.withColumns({"task": spark_partition_id(), "pack": batch_id})
        ),
        num_tasks,
    )


def _group_by_batch(rows: DataFrame, num_tasks: int) -> GroupedData:
    return rows.repartitionById(num_tasks, col("task")).groupBy(_BATCH_KEYS)


def _screen_buckets(
    members: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Generate cross-cluster candidate pairs that share a bucket and pass the signature filter.

    Each bucket is split into blocks, and a *tile* is a pair of blocks. The bucket's largest cluster
    gets dedicated blocks, which need no comparison with each other. Every other block is
    self-joined within its tile with one of those, which avoids an extra copy of each of its nodes.
    """
    members = materialize(members)
    bucket_keys = ["band", "leader"]
    mixed_buckets = (
        members.groupBy(*bucket_keys, "root")
        .agg(F.sum("load").alias("load"))
        .groupBy(*bucket_keys)
        .agg(
            F.max(struct("load", "root"))["root"].alias("main_root"),
            ceil(F.max("load") / _BLOCK_BYTES).alias("main_blocks"),
            ceil((F.sum("load") - F.max("load")) / _BLOCK_BYTES).alias("blocks"),
        )
        .filter(col("blocks") > 0)
    )
    in_main = col("root") == col("main_root")
    node_hash = xxhash64("node")
    block = when(in_main, -1 - pmod(node_hash, "main_blocks")).otherwise(
        pmod(node_hash, "blocks")
    )
    paired_blocks = sequence(
        when(in_main, 0).otherwise(-col("main_blocks")), col("blocks") - 1
    )
    replicated = join_lookup(members, mixed_buckets, bucket_keys).withColumns(
        {"block": block, "met": explode(paired_blocks)}
    )
    side = when(col("met") == -1, 0).otherwise(signum(col("block") - col("met")))
    tiled = replicated.filter(col("block") != col("met")).select(
        xxhash64(*bucket_keys, least("block", "met"), greatest("block", "met")).alias(
            "tile"
        ),
        side.cast("int").alias("side"),
        "band",
        "node",
        "root",
        "load",
    )
    batched, num_tasks = _pack(tiled)
    with_bands = join_lookup(batched, nodes.select("node", "bands"), "node")
    return _group_by_batch(with_bands, num_tasks).applyInArrow(
        lambda pack: _screen_batch(pack, config), _REQUEST_SCHEMA
    )


def _screen_batch(pack: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Filter the pairs in each tile by signature.

    Side -1 is compared with the other side. Side 0 is also compared with itself.
    """
    pack = pack.sort_by([("tile", "ascending"), ("side", "ascending")])
    side, band, nodes, roots = (
        pack[name].to_numpy() for name in ("side", "band", "node", "root")
    )
    bands = pack["bands"].combine_chunks().flatten().to_numpy().reshape(len(pack), -1)
    registers = config.registers(bands)

    def get_run_ends(*columns: np.ndarray) -> np.ndarray:
        bounds = run_bounds(pack["tile"].to_numpy(), *columns)
        return np.repeat(bounds[1:], np.diff(bounds))

    rows = np.arange(len(pack))
    starts = np.where(side == 0, rows + 1, get_run_ends(side))
    counts = get_run_ends() - starts
    candidate_pairs = []
    for part in slice_by_size(counts, _PAIRS_PER_STEP):
        pairs = np.stack(
            (
                np.repeat(rows[part], counts[part]),
                expand_ranges(starts[part], counts[part]),
            )
        )
        pairs = pairs[:, roots[pairs[0]] != roots[pairs[1]]]
        # Deduplicate pairs that share multiple buckets by keeping only the first matching band.
        pairs = pairs[
            :, (bands[pairs[0]] == bands[pairs[1]]).argmax(axis=1) == band[pairs[0]]
        ]
        match_counts = np.count_nonzero(
            registers[pairs[0]] == registers[pairs[1]], axis=1
        )
        candidate_pairs.append(pairs[:, match_counts >= config.plausible_agreement])
    sources, targets = np.hstack(candidate_pairs)
    partners = to_list_array(
        nodes[targets], lengths_to_offsets(np.bincount(sources, minlength=len(pack)))
    )
    candidates = pack.select(["tile", "node", "root", "load"]).append_column(
        "partners", partners
    )
    return candidates.take(np.union1d(sources, targets))


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Verify candidates and return ``(source, target)`` edges between roots, with their count.

    The edges are sufficient to connect every candidate pair that meets the threshold.
    """
    all_partners = flatten(collect_list(when(size("partners") > 0, col("partners"))))
    batched, num_tasks = _pack(candidates)
    merged = batched.groupBy(*_BATCH_KEYS, "node", "root").agg(
        all_partners.alias("partners")
    )
    batches = _group_by_batch(join_lookup(merged, texts, "node"), num_tasks)
    return materialize_and_count(
        batches.applyInArrow(
            lambda pack: _find_similarity_edges(pack, config),
            "source long, target long",
        )
    )


def _find_similarity_edges(pack: pa.Table, config: SimilarityConfig) -> pa.Table:
    pack = pack.sort_by("node")
    nodes = pack["node"].to_numpy()
    roots = pack["root"].to_numpy().copy()
    partners = pack["partners"].combine_chunks()
    partner_rows = np.searchsorted(nodes, partners.values.to_numpy())
    offsets = partners.offsets.to_numpy()
    scorer = ExactSimilarityScorer(
        Shingles.of(pack["text"].combine_chunks(), config.shingle_words)
    )
    min_similarity = config.threshold - _ROUNDING
    edges = []
    for row in np.flatnonzero(np.diff(offsets)):
        candidates = partner_rows[offsets[row] : offsets[row + 1]]
        candidates = candidates[roots[candidates] != roots[row]]
        for part in slice_by_size(scorer.counts[candidates], _SHINGLES_PER_STEP):
            for candidate in candidates[part][
                scorer.upper_bounds(row, candidates[part]) >= min_similarity
            ]:
                if (
                    roots[candidate] != roots[row]
                    and scorer.similarity(row, candidate) >= min_similarity
                ):
                    min_root, max_root = sorted((roots[row], roots[candidate]))
                    edges.append((max_root, min_root))
                    roots[roots == max_root] = min_root
    return pa.table(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["source", "target"]
    )
