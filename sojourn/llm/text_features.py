"""Language-independent, document-level features for text quality classification."""

import string

import numpy as np
import pyarrow as pa

from sojourn.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    get_string_buffers,
    lengths_to_parent_indices,
    run_bounds,
    mix64,
)

_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line": b"\n\v\f\r",
    "stop": b".,;:",
    "shout": b"!?",
    "quote": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_CLASS_COUNT = len(_BYTE_CLASSES) + 1

# Control characters not listed above default to the last class.
_CLASS_OF_BYTE = np.full(256, _CLASS_COUNT - 1)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members)] = _number

_WORD_LENGTH_STEPS = (2, 4, 7, 13, 25)
_CLASS_OF_LENGTH = np.searchsorted(
    _WORD_LENGTH_STEPS, range(_WORD_LENGTH_STEPS[-1] + 1), "right"
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return finite-valued features per text: length, character and word classes, and repetition."""
    data, offsets = get_string_buffers(texts)
    words = Words.of(texts)
    byte_lengths = np.diff(offsets)
    word_counts = words.counts
    byte_counts = _histograms(data, byte_lengths, 256)
    class_counts = [
        byte_counts[:, _CLASS_OF_BYTE == class_id].sum(axis=1)
        for class_id in range(_CLASS_COUNT)
    ]
    byte_probs = byte_counts / np.maximum(byte_lengths, 1)[:, None]
    entropy = -(byte_probs * np.log2(np.where(byte_counts, byte_probs, 1))).sum(axis=1)

    hashes = words.hashes()
    row_indices = lengths_to_parent_indices(word_counts)
    has_next = row_indices[1:] == row_indices[:-1]
    bigram_hashes = mix64(hashes[:-1] * GOLDEN_GAMMA + hashes[1:])[has_next]
    adjacent_repeat_rows = row_indices[1:][has_next & (hashes[1:] == hashes[:-1])]
    length_classes = _CLASS_OF_LENGTH.take(words.ends - words.starts, mode="clip")
    word_features = (
        _histograms(_CLASS_OF_BYTE[data[words.starts]], word_counts, _CLASS_COUNT),
        _histograms(_CLASS_OF_BYTE[data[words.ends - 1]], word_counts, _CLASS_COUNT),
        _histograms(length_classes, word_counts, len(_WORD_LENGTH_STEPS) + 1),
        np.bincount(adjacent_repeat_rows, minlength=len(texts)),
        *_count_repeats(hashes, row_indices, len(texts)),
        *_count_repeats(bigram_hashes, row_indices[1:][has_next], len(texts)),
    )
    return np.column_stack(
        (
            np.log1p(word_counts),
            np.log1p(byte_lengths / np.maximum(word_counts, 1)),
            entropy,
            np.column_stack(class_counts) / np.maximum(byte_lengths, 1)[:, None],
            np.column_stack(word_features) / np.maximum(word_counts, 1)[:, None],
        )
    )


def _histograms(values: np.ndarray, lengths: np.ndarray, num_bins: int) -> np.ndarray:
    flat_indices = np.repeat(np.arange(len(lengths)) * num_bins, lengths)
    flat_indices += values
    return np.bincount(flat_indices, minlength=len(lengths) * num_bins).reshape(
        -1, num_bins
    )


def _count_repeats(
    hashes: np.ndarray, row_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicate occurrences per text, both in total and for the most frequent item."""
    row_bits = num_texts.bit_length()
    keys = np.sort(row_indices.view(np.uint64) << (64 - row_bits) | hashes >> row_bits)
    bounds = run_bounds(keys)
    repeat_counts = np.diff(bounds) - 1
    run_rows = row_indices[bounds[:-1]]
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, run_rows, repeat_counts)
    return np.bincount(run_rows, repeat_counts, num_texts), max_repeats
