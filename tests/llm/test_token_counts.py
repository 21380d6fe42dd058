import random

import pyarrow as pa
import pytest
import sentencepiece

from sojourn.errors import ConfigurationError
from sojourn.llm import queries
from sojourn.llm.token_counts import count_tokens, scan_texts
from sojourn.llm.transducer import MergeRules, Transducer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    random_prose,
    random_texts,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def model_file():
    return queries.tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def count(model_file):
    reference = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return lambda text: len(reference.encode(text or ""))


@pytest.fixture(scope="module")
def machine(model_file):
    return Transducer(MergeRules.from_file(model_file))


@pytest.mark.parametrize("width", [1, 7, 128])
def test_counts_match_sentencepiece_regardless_of_chunk_boundaries(
    machine, count, width
):
    runs = [
        unit * repeats
        for unit in (" ", "a", "=", "ab", ".-", "\r")
        for repeats in range(1, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *random_texts(0, 400),
        *runs,
        *(f"x{run}y" for run in runs),
    ]
    assert scan_texts(machine, pa.array(texts), width).tolist() == list(
        map(count, texts)
    )


def test_counts_match_sentencepiece_for_concatenated_vocabulary_pieces(machine, count):
    rng = random.Random(0)
    continuation_pieces = [
        piece for piece in machine.rules.pieces if not piece.startswith("▁")
    ]
    texts = [
        rng.choice(machine.rules.pieces)
        + "".join(rng.choices(continuation_pieces, k=3))
        for _ in range(1500)
    ]
    assert scan_texts(machine, pa.array(texts)).tolist() == list(map(count, texts))


def test_counts_long_non_synchronising_runs_after_cache_reset(machine, count):
    machine.forget()
    texts = ["b" + "a" * 100_001, "x" + " " * 50_000, "=" * 30_003]
    assert scan_texts(machine, pa.array(texts)).tolist() == list(map(count, texts))


def test_rejects_vocabulary_with_invalid_merge_order():
    with pytest.raises(ConfigurationError):
        MergeRules.from_ranks({"a": 2, "b": 3, "c": 4, "abc": 0, "ab": 1})


def test_count_tokens_handles_edge_cases_and_preserves_columns(
    spark, model_file, count
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "word"),
        (None, "no id"),
        (50, random_prose(0, 300_000)),
    ]
    docs_df = with_conflicting_columns(corpus(spark, rows))
    counts_df = count_tokens(docs_df, model_file)
    assert counts_df.columns == docs_df.columns
    expected = [(doc_id, count(text)) for doc_id, text in rows]
    assert_same_rows(collect_tuples(counts_df, "doc_id", "n_tokens"), expected)
    assert collect_tuples(count_tokens(corpus(spark, []), model_file)) == []


def test_query_matches_sentencepiece_on_sample(spark, sample_extract, count):
    expected = [
        (doc_id, len(text.encode()), count(text), count(text) > 4096)
        for doc_id, text in read_sample_texts(sample_extract).items()
    ]
    assert_same_rows(
        collect_tuples(queries.token_counts(spark, sample_extract)), expected
    )
