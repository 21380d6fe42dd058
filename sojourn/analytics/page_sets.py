"""Frequent itemset mining over pages visited in the same session."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

from sojourn.analytics.navigation import session_paths
from sojourn.runtime import materialise, materialise_with_totals


def frequent_page_sets(
    collection: DataFrame, min_support: float = 0.003, max_size: int = 3
) -> DataFrame:
    """Find sets of 2 to ``max_size`` pages that occur in at least ``min_support`` of all sessions.

    Itemsets grow one page at a time, Apriori-style. A session generates a candidate only if it
    contains both frequent parent itemsets, so infrequent pages in long sessions are never paired.
    FP-growth is not used because it cannot limit itemset size and would enumerate every subset of
    a long page list repeated by a crawler.
    """
    if max_size < 2:
        raise ValueError("max_size must be at least 2")
    baskets, totals = materialise_with_totals(
        session_paths(collection)
        .groupBy(sort_array(array_distinct("path")).alias("urls"))
        .agg(F.min("seq").alias("basket"), count("*").alias("sessions")),
        sessions=zeroifnull(F.sum("sessions")),
    )
    min_sessions = math.ceil(Fraction(str(min_support)) * totals["sessions"])
    support = try_divide("total_sessions", lit(totals["sessions"]))

    def find_frequent_itemsets(df: DataFrame, *key_cols: str) -> DataFrame:
        counts = df.groupBy(*key_cols).agg(F.sum("sessions").alias("total_sessions"))
        return materialise(counts.filter(col("total_sessions") >= min_sessions))

    basket_items = baskets.select("basket", "sessions", explode("urls").alias("url"))
    # An itemset is a sorted `prefix` plus a last `url`; `expected` is the product of page supports.
    basket_itemsets = basket_items.join(
        find_frequent_itemsets(basket_items, "url"), "url"
    ).select(
        "basket",
        "sessions",
        array().cast("array<string>").alias("prefix"),
        "url",
        support.alias("url_support"),
        support.alias("expected"),
    )
    frequent_itemsets = []
    for size in range(2, max_size + 1):
        # Materialise candidates that are used twice (counted, then extended): all but the last size.
        candidates = (
            materialise(_generate_candidate_itemsets(basket_itemsets))
            if size < max_size
            else _generate_candidate_itemsets(basket_itemsets)
        )
        frequent_itemsets.append(
            find_frequent_itemsets(candidates, "prefix", "url", "expected")
        )
        basket_itemsets = candidates.join(
            frequent_itemsets[-1], ["prefix", "url"], "left_semi"
        )

    return reduce(DataFrame.union, frequent_itemsets).select(
        array_append("prefix", col("url")).alias("urls"),
        (F.size("prefix") + 1).alias("set_size"),
        "total_sessions",
        support.alias("support"),
        (support / col("expected")).alias("lift"),
    )


def _generate_candidate_itemsets(basket_itemsets: DataFrame) -> DataFrame:
    """Combine pairs of frequent itemsets in each basket that differ only in their last page."""
    suffixes = sort_array(collect_list(struct("url", "url_support", "expected")))
    remaining_suffixes = F.slice("ends", col("index") + 2, F.size("ends"))
    return (
        basket_itemsets.groupBy("basket", "sessions", "prefix")
        .agg(suffixes.alias("ends"))
        .select("*", posexplode("ends").alias("index", "first"))
        .withColumn("second", explode(remaining_suffixes))
        .select(
            "basket",
            "sessions",
            array_append("prefix", col("first.url")).alias("prefix"),
            "second.url",
            "second.url_support",
            (col("first.expected") * col("second.url_support")).alias("expected"),
        )
    )
