import tracemalloc
import zlib

import numpy as np
import pytest

from sojourn.llm import queries
from sojourn.llm.quality import fit_preferences, fit_quality_model, preference_pairs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_dataframe, collect_tuples

LABELS_SCHEMA = "doc_id long, quality int"

HIGH_QUALITY_ROWS = [(i, random_prose(i, 20 + i)) for i in range(80)]
# Synthetic low-quality documents: uppercase text with exclamation marks, or one repeated word.
LOW_QUALITY_ROWS = [
    *((100 + i, random_prose(i, 30).upper().replace(" ", "!! ")) for i in range(10)),
    *((110 + i, f"w{i}00 " * 40) for i in range(10)),
]


@pytest.fixture(scope="module")
def model(spark):
    valid_labels = [
        (doc_id, int(doc_id < 100))
        for doc_id, _ in HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS
        if doc_id % 4
    ]
    invalid_labels = [(None, 1), (0, None), (4, 0), (4, 1), (999, 0), valid_labels[0]]
    return fit_quality_model(
        corpus(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS),
        make_dataframe(spark, valid_labels + invalid_labels, LABELS_SCHEMA),
    )


def test_strengths_are_recovered_from_noisy_preferences():
    rng = np.random.default_rng(0)
    statistics = rng.normal(size=(200, 3))
    true_strengths = 2 * statistics[:, 0] - np.abs(statistics[:, 1])
    first, second = rng.integers(200, size=(2, 4000))
    first_wins = rng.random(4000) < 1 / (
        1 + np.exp(true_strengths[second] - true_strengths[first])
    )
    winners, losers = np.where(first_wins, [first, second], [second, first])
    fitted_strengths = fit_preferences(statistics, winners, losers).strengths(
        statistics
    )
    assert np.corrcoef(fitted_strengths, true_strengths)[0, 1] > 0.98


def test_drops_unlabelled_low_quality_rows_and_preserves_clean_rows(spark, model):
    docs_df = with_conflicting_columns(
        corpus(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)
    )
    assert_same_rows(
        collect_tuples(model.accepted(docs_df)),
        [row for row in collect_tuples(docs_df) if row[0] < 100],
    )


def test_reject_share_rejects_lowest_scoring_fraction(spark, model):
    scores = model.scores(
        corpus(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS), reject_share=0.5
    ).collect()
    rejected_strengths = [row.strength for row in scores if not row.accepted]
    assert 45 <= len(rejected_strengths) <= 50
    assert max(rejected_strengths) < min(row.strength for row in scores if row.accepted)


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, random_prose(1, 200_000)),
        (None, "word"),
        (4, "word"),
    ]
    scores = model.scores(with_conflicting_columns(corpus(spark, rows))).collect()
    assert len(scores) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.accepted == (row.score >= 0.3) for row in scores
    )
    assert len({row.score for row in scores if row.doc_id in (0, 1)}) == 1
    assert len({row.score for row in scores if row.doc_id in (4, None)}) == 1


def test_untrained_model_accepts_all_rows_and_handles_empty_corpus(spark):
    model = fit_quality_model(
        corpus(spark, []), make_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert model.accepted(corpus(spark, LOW_QUALITY_ROWS)).count() == len(
        LOW_QUALITY_ROWS
    )
    assert model.scores(corpus(spark, [])).count() == 0


def test_predicts_held_out_labels_on_sample(spark, sample_extract):
    labels_df = queries.read_table(spark, sample_extract, "labels")
    rows = (
        queries.quality_classifier(spark, sample_extract)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.predicted == row.quality for row in rows if row.held_out]
    assert np.mean(is_correct) >= 0.95


def test_fitting_and_scoring_keep_one_feature_matrix_in_memory():
    rng = np.random.default_rng(0)
    statistics = rng.random((20_000, 10))
    pairs = preference_pairs(statistics[:, 0] > rng.random(len(statistics)))
    tracemalloc.start()
    try:
        ranker = fit_preferences(statistics, *pairs)
        ranker.strengths(statistics)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * len(statistics) * ranker.weights.nbytes
