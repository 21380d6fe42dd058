import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from sojourn.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from sojourn.llm.prob_minhash import ExactSimilarityScorer, Shingles, compute_signatures
from tests.llm.support import (
    corpus,
    random_prose,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def shingle_counts(text):
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def probability_jaccard(x, y):
    if x.keys().isdisjoint(y):
        return 0
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pairs.items())
        for (xi, yi), count in weight_pairs.items()
        if xi and yi
    )


def brute_force_near_dedup(rows):
    shingles, labels = [shingle_counts(text) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9
        ):
            labels = [
                labels[a] if old_label == labels[b] else old_label
                for old_label in labels
            ]
    for (doc_id, _), label in zip(rows, labels):
        ids = [row[0] for row, other in zip(rows, labels) if other == label]
        class_id = min((other for other in ids if other is not None), default=None)
        yield doc_id, class_id, len(ids), doc_id == class_id


def edited(seed, num_edits):
    words = random_words(-1, 100)
    rng = random.Random(seed)
    for pos in rng.sample(range(10, 90, 10), num_edits):
        words[pos] = "edited"
    return " ".join(words)


CHAIN_WORDS = random_words(-2, 200)
EDGE_CASE_ROWS = [
    (300, None),
    (301, ""),
    (302, " \n"),
    (303, "two words"),
    (304, "two\twords "),
    (305, "two other words"),
    (306, random_prose(6, 50)),
    (306, random_prose(6, 50)),
    (306, random_prose(6, 51)),
    (306, random_prose(7, 50)),
    (None, random_prose(7, 52)),
    (None, random_prose(8, 50)),
]
ROWS = [
    # A group with many pairs just above or just below the similarity threshold.
    *((i, edited(i, 2 + i % 4)) for i in range(45)),
    # A chain in which only adjacent documents are near-duplicates.
    *(
        (100 + step, " ".join(CHAIN_WORDS[8 * step : 8 * step + 100]))
        for step in range(10)
    ),
    # Distinct texts with a common prefix.
    *(
        (200 + i, f"{random_prose(-3, 70)} {random_prose(100 + i, 20)}")
        for i in range(25)
    ),
    # Boundary cases with similarities of exactly 40 / 50 and 39 / 50.
    *zip(
        range(250, 254),
        (
            random_prose(4, 44),
            random_prose(4, 54),
            random_prose(5, 43),
            random_prose(5, 54),
        ),
    ),
    # The same shingles, but with very different weights.
    (260, "a " * 200 + "b " * 10),
    (261, "a " * 10 + "b " * 200),
    (262, "a " * 190 + "b " * 12),
    *EDGE_CASE_ROWS,
]


def test_exact_similarity_upper_bound_and_estimate_agree_with_probability_jaccard():
    texts = [
        "",
        "w0",
        *(random_prose(seed, 10 * seed, vocabulary=2) for seed in range(1, 12)),
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    scorer = ExactSimilarityScorer(shingles)
    signatures = compute_signatures(shingles, 4096)
    for a, b in combinations(range(len(texts)), 2):
        expected = probability_jaccard(
            shingle_counts(texts[a]), shingle_counts(texts[b])
        )
        assert scorer.similarity(a, b) == pytest.approx(expected)
        assert scorer.upper_bounds(a, np.array([a, b]))[1] >= expected - 1e-12
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.035
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array([random_prose(0, 3000), "few words", random_prose(1, 40)])
    batch_signatures = compute_signatures(Shingles.of(texts, 5), 64)
    for row, signature in enumerate(batch_signatures):
        assert (
            compute_signatures(Shingles.of(texts[row : row + 1], 5), 64) == signature
        ).all()


@pytest.mark.parametrize("block_nodes", [3, 512])
def test_classes_match_connected_components_of_similarity_graph(spark, block_nodes):
    docs_df = with_conflicting_columns(corpus(spark, ROWS))
    actual = collect_tuples(near_duplicate_classes(docs_df, block_nodes=block_nodes))
    assert_same_rows(actual, list(brute_force_near_dedup(ROWS)))


def test_keeps_one_unchanged_row_per_class(spark):
    long_rows = [
        (400, random_prose(9, 200_000)),
        (401, random_prose(9, 190_000)),
        (402, random_prose(9, 100_000)),
    ]
    docs_df = with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS + long_rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    rows = collect_tuples(deduped_df)
    assert set(rows) <= set(collect_tuples(docs_df))
    assert Counter(row[0] for row in rows) == Counter(
        [300, 303, 305, 306, 306, None, 400, 402]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(corpus(spark, [])).count() == 0
