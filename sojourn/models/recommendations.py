"""Recommend unseen pages based on the visits of users with similar histories.

Similar users are found by MinHash clustering, as in Das et al., "Google News Personalization"
(2007), which avoids pairwise comparisons of users or pages. Each of a user's clusters votes for
every page its members visited. The exact top-k vote totals are found without computing all of them,
using the threshold algorithm of Fagin et al., "Optimal Aggregation Algorithms for Middleware".

Only votes at or above a threshold are scanned for each user. Larger clusters need more visits for a
page to reach it, so a cluster's join fan-out is bounded by its visit count divided by the threshold
expressed as a fraction.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    nth_value,
    row_number,
    shiftright,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from sojourn.analytics.navigation import session_paths
from sojourn.models.holdout import ModelResult, in_holdout, split_by_date
from sojourn.operators.joins import join_lookup, prefilter_by_batch_keys
from sojourn.operators.ordering import number_rows, top_per_group, with_sort_position
from sojourn.operators.ranges import explode_range
from sojourn.runtime import materialise, materialise_with_totals

_NUM_CLUSTERINGS = 10

# The vote threshold starts here and is lowered each iteration for users with an unresolved top-k.
_INITIAL_VOTE_THRESHOLD = 80_000
_VOTE_THRESHOLD_DIVISOR = 4

# Pages with the same vote are packed into arrays, each spanning at most 2**20 page IDs.
_LIST_BITS = 20

# Packed arrays are far smaller than their exploded rows, so size tasks by vote count rather than
# by shuffle bytes.
_VOTES_PER_TASK = 500_000

# Added to each cluster's size to down-weight very small clusters.
_SMOOTHING = 2


def recommend_pages(
    collection: DataFrame, limit: int = 5, navigation_pages: int = 25
) -> ModelResult:
    """Recommend the top ``limit`` pages that each user had not visited before the holdout.

    The ``navigation_pages`` most popular pages are treated as site navigation and excluded.
    The scores count holdout hits for the recommendations and for a popularity baseline.
    """
    with split_by_date(session_paths(collection, "user_id")) as sessions:
        visits = materialise(
            sessions.filter(isnotnull("user_id"))
            .select(
                "user_id", explode("path").alias("url"), in_holdout().alias("later")
            )
            .distinct()
        )
    history = visits.filter(~col("later"))
    candidates = _select_candidate_pages(history, navigation_pages)
    seen_pages = materialise(
        history.join(candidates, "url", "left").select("user_id", "page")
    )

    def select_top_pages(user_pages: DataFrame, *order: Column | str) -> DataFrame:
        return top_per_group(user_pages, ["user_id"], order, limit, "page_no")

    def flag_holdout_hits(ranked_pages: DataFrame) -> DataFrame:
        return (
            ranked_pages.join(candidates, "page")
            .join(visits.filter("later"), ["user_id", "url"], "left")
            .withColumn("visited_later", isnotnull("later"))
            .select("user_id", "page_no", "url", "visited_later", "page")
        )

    hits = count_if("visited_later")
    popular_pages, baseline_scores = materialise_with_totals(
        flag_holdout_hits(
            select_top_pages(_get_popular_unseen_pages(seen_pages, limit), "page")
        ),
        baseline_hits=hits,
    )
    scored_pages = (
        get_top_voted_pages(seen_pages, limit)
        .unionByName(popular_pages.select("user_id", "page", lit(0).alias("score")))
        .groupBy("user_id", "page")
        .agg(F.sum("score").alias("score"))
    )
    recommendations, scores = materialise_with_totals(
        flag_holdout_hits(select_top_pages(scored_pages, desc("score"), "page")).drop(
            "page"
        ),
        hits=hits,
    )
    return ModelResult(recommendations, scores | baseline_scores)


def _select_candidate_pages(history: DataFrame, navigation_pages: int) -> DataFrame:
    """Return the candidate URLs, with 1-based ``page`` IDs in descending order of popularity."""
    by_popularity = with_sort_position(
        history.groupBy("url").count(), [desc("count"), "url"], "position"
    )
    ranked = number_rows(by_popularity, [], "position", "rank", by_popularity.count())
    pages = ranked.select("url", (col("rank") - navigation_pages).alias("page"))
    return materialise(pages.filter(col("page") > 0))


def compute_cluster_votes(seen_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(user_id, cluster)`` memberships and ``(cluster, page, score)`` votes.

    A vote is the smoothed fraction of the cluster that visited the page. Votes are stored as
    integer millionths so that totals do not depend on summation order.
    """
    members, vote_lists = _build_vote_lists(seen_pages)
    return members, _explode_vote_lists(vote_lists)


def _build_vote_lists(seen_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like ``compute_cluster_votes``, with equal votes packed as ``(cluster, score, pages)``."""
    seen_pages = seen_pages.filter(isnotnull("page"))
    min_hashes = (
        F.min(xxhash64("page", lit(seed))) for seed in range(_NUM_CLUSTERINGS)
    )
    signatures = materialise(
        seen_pages.groupBy("user_id").agg(array(*min_hashes).alias("clusters"))
    )
    cluster_col = explode("clusters").alias("cluster")
    members = signatures.select("user_id", cluster_col)
    visits = join_lookup(seen_pages, signatures, "user_id").select(cluster_col, "page")
    sizes = members.groupBy("cluster").agg(count("*").alias("size"))
    score = ceil(col("count") * 10**6 / (col("size") + _SMOOTHING))
    vote_lists = (
        visits.groupBy("cluster", "page")
        .count()
        .groupBy("cluster", "count", shiftright("page", _LIST_BITS))
        .agg(sort_array(collect_list("page")).alias("pages"))
    )
    return members, join_lookup(vote_lists, sizes, "cluster").select(
        "cluster", score.alias("score"), "pages"
    )


def _explode_vote_lists(vote_lists: DataFrame) -> DataFrame:
    return vote_lists.select("cluster", explode("pages").alias("page"), "score")


def get_top_voted_pages(seen_pages: DataFrame, limit: int) -> DataFrame:
    """Return ``(user_id, page, score)`` for each user's top ``limit`` unseen pages by vote total.

    A cluster's highest unread (below-threshold) vote is an upper bound on what it can still add to
    a page. Once a user's top scores all exceed the sum of those bounds, only a few candidates
    remain, and only their unread votes are looked up.
    """
    seen_pages = seen_pages.filter(isnotnull("page"))
    members, vote_lists = _build_vote_lists(seen_pages)
    vote_lists = active_lists = materialise(vote_lists)
    threshold = _INITIAL_VOTE_THRESHOLD
    resolved_batches = []
    while True:
        pruned, counts = materialise_with_totals(
            _prune_candidates(
                _sum_votes_above_threshold(
                    members, active_lists, seen_pages, threshold
                ),
                limit,
            ),
            open=count_if(~col("certain")),
        )
        resolved_batches.append(
            pruned.filter("certain").withColumn("floor", lit(threshold))
        )
        if not counts["open"]:
            break
        unresolved_users = pruned.filter(~col("certain")).select("user_id").distinct()
        members, remaining = materialise_with_totals(
            members.join(unresolved_users, "user_id", "left_semi"), members=count("*")
        )
        seen_pages = prefilter_by_batch_keys(
            seen_pages, unresolved_users, ["user_id"], counts["open"]
        )
        active_lists = prefilter_by_batch_keys(
            vote_lists, members, ["cluster"], remaining["members"]
        )
        threshold //= _VOTE_THRESHOLD_DIVISOR

    pruned = reduce(DataFrame.union, resolved_batches)
    candidates = pruned.filter(isnotnull("page"))
    partial_clusters = pruned.filter(isnull("page")).select(
        "user_id", "cluster", "floor"
    )
    lookup_keys = join_lookup(
        candidates.filter("unread > 0").select("user_id", "page"),
        partial_clusters,
        "user_id",
    )
    low_votes = _explode_vote_lists(
        vote_lists.filter(col("score") < _INITIAL_VOTE_THRESHOLD)
    )
    unread_votes = join_lookup(lookup_keys, low_votes, ["cluster", "page"]).filter(
        col("score") < col("floor")
    )
    totals = (
        candidates.unionByName(unread_votes, allowMissingColumns=True)
        .groupBy("user_id", "page")
        .agg(F.sum("score").alias("score"))
    )
    return top_per_group(
        totals, ["user_id"], [desc("score"), "page"], limit, "rank"
    ).drop("rank")


def _sum_votes_above_threshold(
    members: DataFrame, vote_lists: DataFrame, seen_pages: DataFrame, threshold: int
) -> DataFrame:
    """Sum votes at or above ``threshold`` into a partial ``score`` per user and unseen page.

    ``unread`` sums the highest below-threshold vote of each contributing cluster. Each of the
    user's clusters also gets a sentinel row with a null page and its own ``unread`` value.
    """
    meets_threshold = col("score") >= threshold
    top_votes = vote_lists.groupBy("cluster").agg(
        collect_list(when(meets_threshold, struct("score", "pages"))).alias("read"),
        zeroifnull(F.max(when(~meets_threshold, col("score")))).alias("unread"),
        F.sum(when(meets_threshold, size("pages"))).alias("votes"),
    )
    cluster_sizes = members.groupBy("cluster").count()
    vote_count = (
        top_votes.join(cluster_sizes, "cluster")
        .agg(F.sum(col("votes") * col("count")))
        .first()[0]
    )
    parallelism = seen_pages.sparkSession.sparkContext.defaultParallelism
    votes_with_sentinel = array_append("read", lit(None))
    return (
        join_lookup(members, top_votes.drop("votes"), "cluster")
        .unionByName(
            seen_pages.withColumnRenamed("page", "seen"), allowMissingColumns=True
        )
        .repartition(max(parallelism, (vote_count or 0) // _VOTES_PER_TASK), "user_id")
        .select(
            "user_id", "cluster", "unread", "seen", inline_outer(votes_with_sentinel)
        )
        .withColumn("page", explode_outer("pages"))
        .groupBy(
            "user_id",
            coalesce("page", "seen").alias("page"),
            when(isnull("page"), col("cluster")).alias("cluster"),
        )
        .agg(*(F.sum(name).alias(name) for name in ("score", "unread", "seen")))
        .filter(isnull("seen"))
    )


def _prune_candidates(partial_scores: DataFrame, limit: int) -> DataFrame:
    """Filter ``_sum_votes_above_threshold`` output to partially read clusters and top-k candidates.

    Pages are returned only for ``certain`` users, for whom no page with entirely unread votes can
    reach the top ``limit``. A page's ``unread`` becomes an upper bound on its remaining score.
    """
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "page")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_cluster = isnull("page")
    unread = col("unread")
    total_unread = col("all_unread")
    kth_score = col("bar")
    ranked = partial_scores.withColumns(
        {
            "rank": row_number().over(rank_window),
            "bar": zeroifnull(nth_value("score", limit).over(full_window)),
            "all_unread": F.sum(when(is_cluster, unread)).over(full_window),
        }
    ).withColumns(
        {
            "certain": (total_unread == 0) | (total_unread < kth_score),
            "unread": when(is_cluster, unread).otherwise(total_unread - unread),
        }
    )
    is_candidate = (col("rank") <= limit) | (unread > 0) & (
        col("score") + unread >= kth_score
    )
    pruned = ranked.filter(
        when(is_cluster, unread > 0).otherwise(col("certain") & is_candidate)
    )
    return pruned.select("user_id", "page", "cluster", "score", "unread", "certain")


def _get_popular_unseen_pages(seen_pages: DataFrame, limit: int) -> DataFrame:
    """Return a superset of each user's ``limit`` most popular unseen pages.

    A user who has seen ``n`` pages has at least ``limit`` unseen ones in the top ``n + limit``.
    """
    seen_counts = seen_pages.groupBy("user_id").agg(count("page").alias("pages"))
    top_pages = explode_range(seen_counts, lit(1), col("pages") + limit, "page")
    return top_pages.join(seen_pages, ["user_id", "page"], "left_anti")
