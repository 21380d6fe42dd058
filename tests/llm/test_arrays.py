import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sojourn.llm.arrays import Words, slice_by_bytes
from tests.llm.support import split_words


@settings(deadline=None)
@given(st.lists(st.text("ab\x00é \n\x1f ", max_size=40), min_size=1, max_size=6))
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    actual = [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert actual == expected
    assert list(words.counts) == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_every_byte_and_position():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    assert len(np.unique(Words.of(pa.array(variants)).hashes())) == 100


def test_slice_by_bytes_covers_all_rows_and_isolates_oversized_text():
    texts = pa.array(["ab", "", "cd", "x" * 50, "e", ""])
    assert list(slice_by_bytes(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert list(slice_by_bytes(texts[:0])) == []
