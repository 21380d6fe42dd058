"""Vectorized NumPy and Arrow helpers for processing batches of text in Spark tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Process texts in slices of this size to keep temporary arrays small.
_SLICE_BYTES = 1 << 20
_SLICE_ROWS = 1 << 14

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent segment index of each element in a flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into a flat array of indices, preserving their order."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string array and its offsets. Assumes no nulls."""
    is_large = texts.type in (pa.large_string(), pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, "<i8" if is_large else "<i4", texts.offset + len(texts) + 1
    )
    offsets = offsets[texts.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences, which Spark strings may contain, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw], pa.large_string()
        )
    return texts


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``; an oversized row gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(max_stop, start + 1), start + _SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def slice_by_bytes(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def blocks(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Iterator[pa.Table]:
    """Regroup record batches with a ``text`` column into tables of about ``target_bytes``."""
    # Use the system allocator because Arrow's default pool retains memory from earlier blocks.
    pa.set_memory_pool(pa.system_memory_pool())
    buffer, buffered_bytes = [], 0
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        buffer.append(chunk)
        if (buffered_bytes := buffered_bytes + chunk.nbytes) >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
    pa.default_memory_pool().release_unused()


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """A whitespace-tokenized batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``.

    Text ``t`` contains the words from index ``offsets[t]`` to ``offsets[t + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = get_string_buffers(texts)
        is_word_byte = ~is_space(data)
        continues_word = np.zeros(len(data) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte chunks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, num_extra_chunks)
        chunk_offsets = 8 * expand_ranges(1, num_extra_chunks)
        chunks = uint64_view[self.starts[word_idx] + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
        np.add.at(
            hashes,
            word_idx,
            mix64(mix64(chunks) + chunk_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(hashes + lengths.view(np.uint64) * GOLDEN_GAMMA)
