import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from sojourn.llm import queries
from sojourn.llm.token_store import CorruptStoreError, Encoder, write_token_store
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    pack_little_endian,
    random_prose,
    random_texts,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

END_OF_TEXT_ID = 50256
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *((1000 - i, random_prose(i, 30, vocabulary=50)) for i in range(300)),
    (-(2**62), "far below"),
    (2**62, random_prose(0, 100_000)),
    (None, "without an id"),
    (4, "word"),
    (4, "same id, other text"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def stored(spark, vocabulary, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("tokens") / "a store")
    docs_df = with_conflicting_columns(corpus(spark, ROWS))
    return write_token_store(docs_df, vocabulary, store_dir, END_OF_TEXT_ID, shards=3)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_phrase_encoding_matches_full_text_encoding(name):
    encoder = Encoder(Path(queries.tokenizer_file(name)).read_text(encoding="utf-8"))
    for seed in range(3):
        texts = EDGE_CASE_TEXTS[1:] + random_texts(seed, 500)
        expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        actual = encoder.encode(pa.chunked_array([texts[:5], texts[5:]]))
        assert actual.to_pylist() == [encoding.ids for encoding in expected]


def test_round_trips_all_rows_with_token_offsets_in_doc_id_order(stored, encode):
    rows = sorted(stored.read().collect(), key=lambda row: row.start)
    expected = [(doc_id, [*encode(text), END_OF_TEXT_ID]) for doc_id, text in ROWS]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(row.doc_id for row in rows[1:]),
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]


def test_frames_support_random_access_and_dictionary_improves_compression(
    stored, encode
):
    entries_df = stored.index().filter("doc_id IN (900, 902)")
    assert sorted(row.doc_id for row in stored.read(entries_df).collect()) == [900, 902]

    entry = entries_df.filter("doc_id = 900").first()
    store_dir = Path(stored.folder)
    frame = (store_dir / entry.file).read_bytes()[
        entry.offset : entry.offset + entry.length
    ]
    dictionary = (store_dir / f"dictionary-{entry.dictionary_hash}.zdict").read_bytes()
    decompressed = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress(frame)
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        *encode(dict(ROWS)[900]),
        END_OF_TEXT_ID,
    ]
    assert len(frame) < len(zstandard.compress(decompressed))


def test_existing_store_is_not_overwritten(spark, stored, vocabulary):
    with pytest.raises(FileExistsError):
        write_token_store(corpus(spark, []), vocabulary, stored.folder, END_OF_TEXT_ID)


def test_empty_store_has_no_rows_and_corrupt_dictionary_raises(
    spark, vocabulary, tmp_path
):
    store = write_token_store(
        corpus(spark, []), vocabulary, str(tmp_path), END_OF_TEXT_ID
    )
    assert store.read().count() == 0
    # Deliberately corrupt the dictionary and delete the file system's own checksum file.
    next(tmp_path.glob("dictionary-*")).write_bytes(b"another dictionary")
    next(tmp_path.glob(".dictionary-*.crc")).unlink()
    with pytest.raises(CorruptStoreError):
        store.read()


def test_query_matches_reference_tokenizer_on_sample(spark, sample_extract, encode):
    expected, start = [], 0
    for doc_id, text in sorted(read_sample_texts(sample_extract).items()):
        ids = [*encode(text), 0]
        expected.append((doc_id, start, len(ids), zlib.crc32(pack_little_endian(ids))))
        start += len(ids)
    assert_same_rows(
        collect_tuples(queries.token_store(spark, sample_extract)), expected
    )
