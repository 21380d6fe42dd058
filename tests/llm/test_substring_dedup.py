import random

import numpy as np
import pytest

from sojourn.llm import queries
from sojourn.llm.arrays import mix64
from sojourn.llm.recompression import window_anchors
from sojourn.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    corpus,
    random_prose,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_tuples


def brute_force_substring_dedup(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[shift:] for shift in range(window))))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    ):
        for _, ngram in enumerate_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate_ngrams(words if doc_id is not None else []):
            if first_doc_ids[ngram] < doc_id:
                removed_positions.update(range(start, start + window))
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduped_text, sorted(
            removed_positions
        )


def generate_overlapping_text(seed, window):
    """Concatenate roughly window-sized spans of shared passages, word runs and periodic texts."""
    rng, words = random.Random(seed), []
    sources = [
        random_words(0, 4 * window),
        random_words(1, 4 * window, vocabulary=2),
        ["run"] * 2 * window + ["other"] * 2 * window,
        ["a", "b", "é"] * 2 * window,
    ]
    for part in range(rng.randrange(1, 5)):
        start = rng.randrange(2 * window)
        length = rng.choice([window - 1, window, window + 1, 2 * window])
        words += [*rng.choice(sources)[start : start + length], f"own{seed}-{part}"]
    return "".join(word + rng.choice([" ", " ", "\n", " \t "]) for word in words[:-1])


@pytest.mark.parametrize("vocabulary", [2, 3, 10, 10_000])
def test_window_anchor_is_independent_of_surrounding_context(vocabulary):
    rng = np.random.default_rng(vocabulary)
    blocks = rng.integers(1, vocabulary + 1, (2, 3000, 70), np.uint64)
    blocks[1, :, :50] = blocks[0, :, :50]
    anchor_hashes, anchor_indices = window_anchors(mix64(blocks.ravel()), 50, 8)
    first, second = np.append(anchor_hashes, np.uint64(0))[
        anchor_indices[::70]
    ].reshape(2, -1)
    assert (first == second).all()
    assert np.mean(first != 0) > 0.5


def test_typical_text_needs_far_fewer_anchors_than_windows():
    word_hashes = mix64(np.random.default_rng(0).integers(1, 5000, 50_000, np.uint64))
    _, anchor_indices = window_anchors(word_hashes, 50, 8)
    assert (
        len(np.unique(anchor_indices)) + np.count_nonzero(anchor_indices < 0)
        < len(word_hashes) / 12
    )


@pytest.mark.parametrize("window", [3, 50])
def test_removed_words_match_brute_force(spark, window):
    rows = [
        *(
            ((7 * seed) % 80, generate_overlapping_text(seed, window))
            for seed in range(80)
        ),
        *enumerate(EDGE_CASE_TEXTS, start=100),
        *((200 + i, random_prose(2, 60)) for i in range(40)),
        (300, f"{random_prose(3, 60)} {random_prose(3, 60)}"),
        (301, random_prose(4, 60)),
        (301, random_prose(4, 60)),
        (301, f"{random_prose(4, 60)} {random_prose(2, 55)}"),
        (None, f"{random_prose(2, 60)} {random_prose(5, 60)}"),
        (302, random_prose(5, 60)),
    ]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(corpus(spark, rows)), window
    )
    actual = [
        (*row[:4], [pos for start, end in row.removed for pos in range(start, end)])
        for row in result_df.collect()
    ]
    assert_same_rows(actual, list(brute_force_substring_dedup(rows, window)))


def test_detects_duplicate_substring_at_end_of_long_text(spark):
    rows = [
        (1, random_prose(1, 70)),
        (2, f"{random_prose(0, 300_000)} {random_prose(1, 70)}"),
        (3, random_prose(0, 250_000)),
    ]
    result_df = remove_duplicate_substrings(corpus(spark, rows))
    assert_same_rows(
        collect_tuples(result_df, "doc_id", "n_removed"),
        [(1, 0), (2, 70), (3, 250_000)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " ")]])
def test_removes_nothing_from_empty_or_blank_corpus(spark, rows):
    assert_same_rows(
        collect_tuples(remove_duplicate_substrings(corpus(spark, rows))),
        list(brute_force_substring_dedup(rows, 50)),
    )


def test_query_matches_reference_sql(spark, sample_extract):
    result_df = queries.substring_dedup(spark, sample_extract)
    assert_matches_sql(result_df, sample_extract, "substring_dedup")
