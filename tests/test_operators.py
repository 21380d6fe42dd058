"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, count
from sojourn.operators import graphs
from sojourn.operators.dedup import deduplicate_by_key
from sojourn.operators.ordering import (
    count_transitions,
    number_rows,
    running_total,
    with_sort_position,
)
from sojourn.operators.ranges import explode_range, fill_missing_dates
from sojourn.operators.staging import with_partition_date
from tests.support import assert_same_rows, make_dataframe, settings, collect_tuples

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_deduplicate_keeps_first_row_without_mixing_duplicate_values(spark):
    rows = [
        (5, "a", "late"),
        (1, "a", None),
        (3, None, "x"),
        (4, None, "y"),
        (2, "A", "z"),
    ]
    repartitioned_df = make_dataframe(
        spark, rows, "seq int, key string, value string"
    ).repartition(4)
    deduplicated_df = deduplicate_by_key(repartitioned_df, ["key"], copies=count("*"))
    assert_same_rows(
        collect_tuples(deduplicated_df),
        [(1, "a", None, 2), (3, None, "x", 2), (2, "A", "z", 1)],
    )


def test_running_totals_carry_across_blocks_at_every_level(spark):
    rng = random.Random(1)
    random_positions = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (6, 19, 42, 63)
        for _ in range(300)
    }
    positions = sorted(random_positions | {-(2**63), 2**63 - 1})
    rows = [
        (rng.choice("aab"), position, rng.randrange(-5, 9)) for position in positions
    ]
    expected = []
    for group in "ab":
        group_rows = [row for row in rows if row[0] == group]
        expected += [
            (*row, total)
            for row, total in zip(group_rows, accumulate(row[2] for row in group_rows))
        ]

    df = make_dataframe(spark, rows, "g string, position bigint, n int")
    assert_same_rows(
        collect_tuples(running_total(df, ["g"], "position", col("n"), "total")),
        expected,
    )


@pytest.mark.parametrize("row_count", [None, 500])
def test_numbers_rows_in_string_sort_order(spark, row_count):
    words = [f"same-prefix-{random.Random(n).random()}" for n in range(500)]
    df = make_dataframe(spark, [(word,) for word in words], "word string")
    with settings(spark, NO_PARTITION_COALESCING):
        positioned_df = with_sort_position(df, ["word"], "position")
    numbered_df = number_rows(positioned_df, [], "position", "number", row_count)
    assert sorted(collect_tuples(numbered_df, "number", "word")) == list(
        enumerate(sorted(words), start=1)
    )


def test_counts_transitions_across_range_partition_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([0, 0, rng.randrange(40)]), seq, rng.choice("xyz"))
        for seq in range(900)
    ]
    expected = Counter(
        (a[0], a[2], b[2]) for a, b in pairwise(sorted(rows)) if a[0] == b[0]
    )

    df = make_dataframe(spark, rows, "user int, seq int, value string")
    with settings(spark, NO_PARTITION_COALESCING):
        transitions_df = count_transitions(df, "user", ["seq"], "value")
        actual = collect_tuples(
            transitions_df.groupBy("user", "before", "after").sum("count")
        )
    assert {row[:3]: row[3] for row in actual} == expected


def test_explode_range_emits_every_value_of_long_range(spark):
    df = make_dataframe(spark, [(-3, 10_000), (7, 7)], "first bigint, last bigint")
    actual = collect_tuples(
        explode_range(df, col("first"), col("last"), "n"), "first", "n"
    )
    assert sorted(actual) == [*((-3, n) for n in range(-3, 10_001)), (7, 7)]


def test_fills_missing_dates_between_days_with_positive_counts(spark):
    counts = [(date(2024, 2, 28), 4), (date(2024, 3, 1), 1), (date(2024, 3, 9), 0)]
    filled_df = fill_missing_dates(
        make_dataframe(spark, counts, "day date, n int"), "day", "n"
    )
    assert sorted(collect_tuples(filled_df)) == [
        counts[0],
        (date(2024, 2, 29), 0),
        counts[1],
    ]


def test_partition_date_is_parsed_from_string_but_not_integer(spark):
    df = make_dataframe(spark, [("20240131", 20240131)], "text string, number int")
    assert with_partition_date(df, "text").first().partition_date == date(2024, 1, 31)
    assert with_partition_date(df, "number").first().partition_date is None


def test_connected_components_of_long_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1500, n) for n in range(1000, 1300)),
        (2**63 - 1, -(2**63)),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))

    result_df = graphs.connected_components(
        make_dataframe(spark, edges, "source bigint, target bigint")
    )
    assert_same_rows(
        collect_tuples(result_df),
        [(n, min(c)) for n, c in components.items() if n != min(c)],
    )


@pytest.mark.parametrize("length, max_joined_jumps", [(150, 10**6), (22, -1)])
def test_bfs_matches_reference_on_deep_cyclic_graph(
    spark, monkeypatch, length, max_joined_jumps
):
    monkeypatch.setattr(graphs, "_MAX_JOINED_JUMPS", max_joined_jumps)
    rng = random.Random(5)
    nodes = rng.sample(range(2 * length), 2 * length)
    layers = list(zip(nodes[::2], nodes[1::2]))
    edges = [*pairwise(nodes[::2]), (-1, nodes[0])]
    for layer, next_layer in pairwise(layers):
        edges += [
            (a, b)
            for a in layer + next_layer
            for b in layer + next_layer
            if rng.random() < 0.4
        ]

    expected, frontier = {}, {nodes[0]: (0, None)}
    while frontier:
        expected |= frontier
        frontier_edges = sorted(
            edge for edge in edges if edge[0] in frontier and edge[1] not in expected
        )
        frontier = {b: (frontier[a][0] + 1, a) for a, b in reversed(frontier_edges)}

    result_df = graphs.breadth_first_search(
        make_dataframe(spark, edges, "source int, target int"),
        make_dataframe(spark, [nodes[:1]], "node int"),
    )
    assert_same_rows(
        collect_tuples(result_df),
        [(node, *depth_and_parent) for node, depth_and_parent in expected.items()],
    )


def test_page_rank_matches_reference_when_hub_is_sharded(spark):
    rng = random.Random(4)
    nodes = range(40)
    weights = {(0, n): n for n in nodes[1:]} | {
        tuple(rng.sample(nodes, 2)): 2 for _ in range(30)
    }
    out_weights = {n: sum(w for (a, _), w in weights.items() if a == n) for n in nodes}
    scores = [1 / 40] * 40
    for _ in range(3):
        dangling_share = sum(scores[n] for n in nodes if not out_weights[n]) / 40
        contributions = [0.0] * 40
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = [
            0.15 / 40 + 0.85 * (contribution + dangling_share)
            for contribution in contributions
        ]

    edges = [(*pair, w) for pair, w in weights.items()] + [(n, n, 0) for n in nodes]
    edges_df = make_dataframe(spark, edges, "source int, target int, weight int")
    result_df = graphs.page_rank(
        edges_df, damping=0.85, iterations=3, edges_per_shard=4
    )
    assert_same_rows(collect_tuples(result_df), list(enumerate(scores)))
