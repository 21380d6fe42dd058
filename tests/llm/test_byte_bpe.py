import random
import string
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql.functions import col, lit

from sojourn.llm import queries
from sojourn.llm.byte_bpe import ByteBpe
from sojourn.llm.phrases import SPLIT_PATTERN
from sojourn.llm.transducer import MergeRules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    pack_little_endian,
    random_prose,
    random_texts,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, executed_plan, collect_tuples


def load(name):
    bpe = ByteBpe.from_file(queries.tokenizer_file(name))
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={}
    )
    return bpe, reference.encode_ordinary


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    bpe, encode = load(name)
    long_words = [
        *("a" * length for length in (59, 60, 61, 62, 63, 64, 100_001)),
        " " * 999 + "!?" * 300 + "日本" * 200,
        "".join(random.Random(0).choices("theisn", k=1500)),
        "".join(random.Random(0).choices(string.ascii_letters, k=50_000)),
        "".join(map(chr, range(0x4E00, 0x9FA0))),
    ]
    vocab_text = "\n".join(token.decode(errors="ignore") for token in bpe.ranks)
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(0, 500),
        *long_words,
        vocab_text,
        random_prose(0, 50_000),
    ]
    rows = [*enumerate(texts), (4, "word"), (None, "without an id")]
    encoded_df = bpe.encode(
        with_conflicting_columns(corpus(spark, rows)), block_bytes=200_000
    )
    actual = collect_tuples(encoded_df.withColumn("decoded", bpe.decode(col("ids"))))
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("max_words", [0, 300, 100_000])
def test_token_ids_are_independent_of_common_word_cache(spark, max_words):
    bpe, encode = load("byte_bpe_50k.tiktoken")
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *random_texts(1, 300), random_prose(0, 2000)])
    )
    docs_df = with_conflicting_columns(corpus(spark, rows))
    common_words = bpe.common_words(docs_df, max_words)
    assert min(max_words, 1000) <= len(common_words) <= max_words
    expected = [(doc_id, encode(text or "")) for doc_id, text in rows]
    assert_same_rows(collect_tuples(bpe.encode(docs_df, common_words)), expected)


def test_letter_and_digit_splitting_matches_tiktoken_across_unicode_versions(spark):
    bpe, encode = load("byte_bpe_50k.tiktoken")
    # A contraction suffix such as 's is a separate pre-token only after a letter or a digit.
    code_points = [
        *range(0x20, 0x900),
        *range(0x11D00, 0x11E00),
        *range(0x10000, 0x40000, 37),
    ]
    rows = [
        (code_point, f"{chr(code_point)}'s") for code_point in sorted(set(code_points))
    ]
    expected = [(code_point, encode(text)) for code_point, text in rows]
    assert_same_rows(collect_tuples(bpe.encode(corpus(spark, rows))), expected)


def test_vocabulary_satisfies_ascending_merge_rank_invariant():
    ranks = load("byte_bpe_50k.tiktoken")[0].ranks
    MergeRules.from_ranks(
        {token.decode("latin-1"): rank for token, rank in ranks.items()}
    )


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    bpe, encode = load("byte_bpe_50k.tiktoken")
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert collect_tuples(bpe.encode(docs_df)) == [
        (1, encode("a\N{REPLACEMENT CHARACTER}b"))
    ]


def test_ids_truncated_mid_character_decode_to_byte_prefix(spark):
    bpe, encode = load("byte_bpe_50k.tiktoken")
    (decoded,) = spark.range(1).select(bpe.decode(lit(encode("😀")[:1]))).first()
    assert decoded and decoded != "😀".encode() and "😀".encode().startswith(decoded)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_corpus_encodes_to_no_tokens_without_shuffle(spark, rows):
    encoded_df = load("byte_bpe_50k.tiktoken")[0].encode(corpus(spark, rows))
    assert_same_rows(collect_tuples(encoded_df), [(doc_id, []) for doc_id, _ in rows])
    assert "Exchange" not in executed_plan(encoded_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_corpus_has_no_common_words(spark, rows):
    assert len(load("byte_bpe_50k.tiktoken")[0].common_words(corpus(spark, rows))) == 0


def test_query_matches_tiktoken_on_sample(spark, sample_extract):
    _, encode = load("byte_bpe_50k.tiktoken")
    expected = []
    for doc_id, text in read_sample_texts(sample_extract).items():
        ids = encode(text)
        digests = (
            sha256(content).hexdigest()
            for content in (pack_little_endian(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(collect_tuples(queries.byte_bpe(spark, sample_extract)), expected)


def test_encode_plan_does_not_embed_vocabulary(spark):
    bpe, _ = load("byte_bpe_50k.tiktoken")
    docs_df = spark.range(3).select(
        col("id").alias("doc_id"), lit("some words").alias("text")
    )
    assert len(executed_plan(bpe.encode(docs_df))) < 100_000
