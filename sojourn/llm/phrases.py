"""Deduplicate phrases so that a byte-level tokenizer processes each distinct phrase only once.

A *phrase* ends where ASCII whitespace follows a non-whitespace character. ``SPLIT_PATTERN`` never
matches or looks ahead across such a boundary, so tokenizing a text is equivalent to concatenating
the tokens of its phrases.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from sojourn.llm.arrays import (
    get_string_buffers,
    is_space,
    to_list_array,
    slice_by_bytes,
    replace_invalid_utf8,
)

# The published pre-tokenization regex for byte-level vocabularies in the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the last two UTF-8 bytes of non-ASCII whitespace; the highest is U+3000.
_WIDE_SPACE_ENDS = np.zeros((256, 256), bool)
for _space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _WIDE_SPACE_ENDS[tuple(_space.encode()[-2:])] = True


def _split_phrases(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded phrases of all texts, and each text's offset into them."""
    data, text_offsets = get_string_buffers(replace_invalid_utf8(texts))
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(space_mask[1:], space_mask[:-1], out=is_boundary[1:-1])
    multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
    is_boundary[multibyte_ends + 1] = ~_WIDE_SPACE_ENDS[
        data[multibyte_ends - 1], data[multibyte_ends]
    ]
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    phrases = pa.StringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )
    return phrases.dictionary_encode(), np.searchsorted(offsets, text_offsets)


def flat_map_phrases(
    texts: pa.ChunkedArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Apply ``encode`` to the distinct phrases and concatenate the integer lists for each text."""
    parts = [
        _split_phrases(chunk[part])
        for chunk in texts.chunks
        for part in slice_by_bytes(chunk)
    ]
    all_phrases = pa.chunked_array(
        [phrases.dictionary for phrases, _ in parts], pa.string()
    )
    all_phrases = all_phrases.combine_chunks().dictionary_encode()
    encoded = encode(all_phrases.dictionary)
    dict_offset = 0
    results = [encoded[:0]]
    for phrases, text_offsets in parts:
        lists = encoded.take(all_phrases.indices[dict_offset:].take(phrases.indices))
        results.append(
            to_list_array(lists.values, lists.offsets.to_numpy()[text_offsets])
        )
        dict_offset += len(phrases.dictionary)
    return pa.concat_arrays(results)
