from collections import Counter

import pytest

from sojourn.llm.mixing import plan_mix
from tests.llm.support import (
    corpus,
    random_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples

ROWS = [
    *((i, random_prose(i, 1 + i % 7), "big") for i in range(3000)),
    *((4000 + i, random_prose(i, 5), "Small") for i in range(20)),
    *((5000 + i, random_prose(i, 9), "é") for i in range(300)),
    *((6000 + i, random_prose(i, 6), None) for i in range(400)),
    (7000, None, "big"),
    (7001, " \n", "without words"),
    (7002, "repeated row", "big"),
    (7002, "repeated row", "big"),
    (None, "without an id", "é"),
    (7003, random_prose(0, 4000), "one long text"),
]


def compute_expected_targets(sizes, weight_cycle, budget):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[i % len(weight_cycle)] for i, source in enumerate(sources)
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(with_conflicting_columns(corpus(spark, ROWS)), (5, 2, 1))


def test_sampled_size_per_source_is_within_half_a_document_of_capped_target(mix):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    targets = compute_expected_targets(sizes, (5, 2, 1), sizes.total())
    assert targets["Small"] == 3 * sizes["Small"]

    decisions = mix.decisions().collect()
    assert Counter(row[:2] for row in decisions) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS
    )
    for source, target in targets.items():
        source_rows = [row for row in decisions if row.source == source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert [*{row.target for row in source_rows}] == [pytest.approx(target)]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3
            for row in source_rows
        )


def test_mixed_rows_match_planned_copies_and_preserve_columns(mix):
    expected_copies = Counter()
    for row in mix.decisions().collect():
        expected_copies[row.doc_id] += row.copies
    rows = collect_tuples(mix.rows())
    assert mix.rows().columns == mix.docs.columns
    assert Counter(row[0] for row in rows) == expected_copies
    assert set(rows) <= set(collect_tuples(mix.docs))


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    repartitioned_mix = plan_mix(corpus(spark, ROWS[::-1]).repartition(3), (5, 2, 1))
    assert_same_rows(
        collect_tuples(repartitioned_mix.decisions()), collect_tuples(mix.decisions())
    )


def test_smaller_budget_samples_subset_and_unlisted_sources_are_excluded(spark):
    small_sample, large_sample = (
        Counter(
            collect_tuples(
                plan_mix(corpus(spark, ROWS), {"big": 3, None: 1}, fraction).rows()
            )
        )
        for fraction in (0.2, 0.9)
    )
    assert small_sample < large_sample
    assert {source for _, _, source in large_sample} == {"big", None}


def test_empty_corpus_returns_empty_mix(spark):
    mix = plan_mix(corpus(spark, []), (5, 2, 1))
    assert mix.decisions().count() == mix.rows().count() == 0
