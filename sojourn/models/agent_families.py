"""Cluster user agents that the device mart cannot classify into client families."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from sojourn.functions.agents import OTHER_BROWSER, browser
from sojourn.operators.dedup import deduplicate_by_key
from sojourn.operators.graphs import connected_components
from sojourn.operators.joins import join_lookup
from sojourn.operators.payloads import unpack
from sojourn.runtime import materialise

# Token sets indexed under the same token are compared in blocks of about this size.
_BLOCK_SETS = 2048


def tokenize_user_agent(user_agent: Column) -> Column:
    """Return a user agent's distinct lower-case tokens in order, excluding versions and IDs."""
    tokens = regexp_extract_all(
        lower(user_agent), lit(r"(?<![\p{L}\d])\p{L}{2,}+(?!\d)"), 0
    )
    return array_distinct(tokens)


def discover_agent_families(
    replica: DataFrame, min_similarity: float = 0.5
) -> DataFrame:
    """Return one row per user agent of an unknown browser, with its family and a family keyword.

    Two agents are linked if the Jaccard similarity of their tokens is at least ``min_similarity``.
    A family is a connected component, named after its most frequent agent. ``rule_word`` is the
    token that best distinguishes it from other families, as a starting point for a new
    classification rule.
    """
    agents = materialise(
        unpack(replica, "device")
        .filter(isnotnull("device") & (browser() == OTHER_BROWSER))
        .groupBy("device")
        .agg(count("*").alias("sessions_count"))
        .withColumn("words", tokenize_user_agent(col("device")))
        .withColumn("node", xxhash64(sort_array("words")))
    )
    components = _find_similarity_components(agents, min_similarity)
    members = materialise(
        agents.join(components, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    families = members.groupBy("root").agg(
        F.min(struct(-col("sessions_count"), "device"))["device"].alias("family"),
        count("*").alias("family_agents"),
        F.sum("sessions_count").alias("family_sessions"),
    )
    family_details = families.join(_most_distinctive_words(members), "root", "left")
    return join_lookup(members, family_details, "root").select(
        "device",
        "sessions_count",
        "family",
        "rule_word",
        "family_agents",
        "family_sessions",
    )


def _find_similarity_components(agents: DataFrame, min_similarity: float) -> DataFrame:
    """Return the connected components of similar token sets as ``(node, root)``.

    Sets indexed under a token are first compared with one representative, which connects most of a
    large family at linear cost. Candidate pairs still in different components are compared next.
    """
    prefix_index = materialise(_build_prefix_index(agents, min_similarity))
    overlap, union_size = (
        size(set_op("words", "other_words"))
        for set_op in (array_intersect, array_union)
    )

    def find_edges(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
        right = right.select(*join_keys, "root", "words").toDF(
            *join_keys, "target", "other_words"
        )
        return (
            join_lookup(left, right, join_keys)
            .filter(
                (col("root") != col("target"))
                & (overlap >= union_size * min_similarity)
            )
            .select(col("root").alias("source"), "target")
        )

    nodes = prefix_index.withColumn("root", col("node"))
    roots = connected_components(
        find_edges(nodes, deduplicate_by_key(nodes, ["word"], order="node"), "word")
    )

    with_roots = join_lookup(prefix_index, roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    token_stats = (
        with_roots.groupBy("word", "root")
        .count()
        .groupBy("word")
        .agg(
            F.max(struct("count", "root"))["root"].alias("main_root"),
            ceil(F.sum("count") / _BLOCK_SETS).alias("blocks"),
        )
    )
    token_sets = materialise(join_lookup(with_roots, token_stats, "word"))
    salted_sets = token_sets.withColumn("block", pmod("node", "blocks"))
    probe_sets = token_sets.filter(col("root") != col("main_root")).withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    return connected_components(
        find_edges(probe_sets, salted_sets, "word", "block").union(roots)
    )


def _build_prefix_index(agents: DataFrame, min_similarity: float) -> DataFrame:
    """Index each distinct token set by enough of its rarest tokens that similar sets share one."""
    tokens = agents.select("node", explode("words").alias("word")).distinct()
    by_rarity = sort_array(collect_list(struct("count", "word")))["word"].alias("words")
    token_sets = (
        join_lookup(tokens, tokens.groupBy("word").count(), "word")
        .groupBy("node")
        .agg(by_rarity)
    )
    max_unmatched = size("words") - ceil(size("words") * min_similarity).cast("int")
    return token_sets.withColumn(
        "word", explode(F.slice("words", 1, max_unmatched + 1))
    )


def _most_distinctive_words(members: DataFrame) -> DataFrame:
    """Select each family's token with the highest in-family minus out-of-family session count.

    Ties are broken by the earliest token position.
    """
    family_counts = (
        members.select(
            "root", "sessions_count", posexplode("words").alias("place", "rule_word")
        )
        .groupBy("root", "rule_word")
        .agg(F.sum("sessions_count").alias("inside"), F.min("place").alias("place"))
    )
    totals = family_counts.groupBy("rule_word").agg(F.sum("inside").alias("overall"))
    outside_count = col("overall") - col("inside")
    sort_key = struct(outside_count - col("inside"), "place", "rule_word")
    top_tokens = deduplicate_by_key(
        join_lookup(family_counts, totals, "rule_word"), ["root"], order=sort_key
    )
    return top_tokens.select("root", "rule_word")
