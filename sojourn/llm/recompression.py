"""Locally consistent parsing of word sequences: identical passages get the same interior symbols.

Recompression (Jeż, "Recompression: A Simple and Powerful Technique for Word Equations", 2016)
alternates two steps. Run compression replaces each run of a symbol with a new symbol. Pair
compression partitions symbols into left and right sets, and merges each adjacent left-right pair.
A new symbol is identified by a hash of its children, and one bit of that hash determines its side.
All tasks therefore produce the same ids without a shared dictionary, and no level needs a shuffle.

Whether a symbol is created depends on a few surrounding words, its *context*, which is tracked
exactly. Every occurrence of the same context produces the same symbol.
"""

from typing import NamedTuple

import numpy as np

from sojourn.llm.arrays import GOLDEN_GAMMA, mix64

_LEVELS = 20
_RUN_SALT = np.uint64(0xD6E8FEB86659FD93)


class Symbols(NamedTuple):
    """Symbol ``i`` spans the words ``bounds[i]:bounds[i + 1]``, with context ``low[i]:high[i]``."""

    names: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def having_seen(self, left: np.ndarray, right: np.ndarray) -> "Symbols":
        """Extend the contexts of symbols whose parsing depends on their left or right neighbor."""
        prev_low = np.concatenate(([-1], self.low[:-1]), dtype=np.int32)
        next_high = np.concatenate((self.high[1:], self.bounds[-1:] + 1))
        return self._replace(
            low=self.low + (prev_low - self.low) * left,
            high=self.high + (next_high - self.high) * right,
        )

    def joined(
        self, merge_mask: np.ndarray
    ) -> tuple["Symbols", np.ndarray, np.ndarray]:
        """Merge each symbol with the next where ``merge_mask`` is true.

        Returns the merged symbols, with the first child index and child count of each.
        """
        offsets = np.flatnonzero(np.concatenate(([True], ~merge_mask, [True])))
        starts = offsets[:-1]
        merged = (
            self.names[starts],
            self.bounds[offsets],
            self.low[starts],
            self.high[offsets[1:] - 1],
        )
        return Symbols(*merged), starts, np.diff(offsets)


def _compress_runs(
    symbols: Symbols, fingerprints: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    # One adjacent word is usually enough to tell symbols apart, which keeps contexts short.
    first = fingerprints[symbols.bounds[:-1]]
    last = fingerprints[symbols.bounds[1:] - 1]
    symbols = symbols.having_seen(
        left=np.concatenate(([True], last[1:] == last[:-1])),
        right=np.concatenate((first[1:] == first[:-1], [True])),
    )
    np.minimum(symbols.low, symbols.bounds[:-1] - 1, out=symbols.low)
    np.maximum(symbols.high, symbols.bounds[1:] + 1, out=symbols.high)
    runs, _, sizes = symbols.joined(symbols.names[1:] == symbols.names[:-1])
    new_idx = np.flatnonzero(sizes > 1)
    runs.names[new_idx] = mix64(
        runs.names[new_idx] + sizes[new_idx].view(np.uint64) * _RUN_SALT
    )
    return runs, new_idx


def _compress_pairs(symbols: Symbols, level: int) -> tuple[Symbols, np.ndarray]:
    is_left = (symbols.names & (1 << level)) == 0
    extended = symbols.having_seen(left=~is_left, right=is_left)
    pairs, starts, sizes = extended.joined(is_left[:-1] > is_left[1:])
    new_idx = np.flatnonzero(sizes > 1)
    pairs.names[new_idx] = mix64(
        pairs.names[new_idx] * GOLDEN_GAMMA + symbols.names[starts[new_idx] + 1]
    )
    return pairs, new_idx


def _long_symbols(
    words: np.ndarray, min_words: int, max_context: int
) -> list[np.ndarray]:
    """Return hashes and contexts of symbols at any level within the length and context limits."""
    bounds = np.arange(len(words) + 1, dtype=np.int32)
    symbols = Symbols(words, bounds, bounds[:-1], bounds[1:])
    fingerprints = words.astype("u2")
    results = []
    for level in range(_LEVELS):
        for compress, argument in (
            (_compress_runs, fingerprints),
            (_compress_pairs, level),
        ):
            symbols, new_idx = compress(symbols, argument)
            new_idx = new_idx[
                symbols.bounds[new_idx + 1] - symbols.bounds[new_idx] >= min_words
            ]
            new_idx = new_idx[
                symbols.high[new_idx] - symbols.low[new_idx] <= max_context
            ]
            results.append(
                (symbols.names[new_idx], symbols.low[new_idx], symbols.high[new_idx])
            )
    return [np.concatenate(column) for column in zip(*results)]


def window_anchors(
    words: np.ndarray, window_size: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select an anchor symbol for each sliding window of word hashes, based only on its contents.

    Returns the symbol hashes and, for each window start, the index of its anchor, or -1 if no
    symbol spans ``min_words``. Identical windows get identical hashes. The symbol with the shortest
    context is selected, since it can be shared by the most neighboring windows.
    """
    num_windows = len(words) - window_size + 1
    if num_windows <= 0:
        return words[:0], np.empty(0, np.int32)
    hashes, low, high = _long_symbols(words, min_words, window_size)
    order = np.lexsort((low, hashes, low - high))
    hashes = hashes[order]
    low = low[order]
    high = high[order]

    # Apply a range-max update over each symbol's windows, as two overlapping power-of-two ranges.
    starts = np.maximum(high - window_size, 0)
    ends = np.minimum(low + 1, num_windows)
    anchors = np.full(num_windows, -1, np.int32)
    for power in reversed(range(window_size.bit_length())):
        size = 1 << power
        anchors[size:] = np.maximum(anchors[size:], anchors[:-size])
        candidates = np.flatnonzero((ends - starts) >> power == 1).astype(np.int32)
        np.maximum.at(anchors, starts[candidates], candidates)
        np.maximum.at(anchors, ends[candidates] - size, candidates)
    return hashes, anchors
