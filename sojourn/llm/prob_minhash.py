"""Weighted word shingling, exact probability Jaccard similarity, and ProbMinHash signatures.

Each shingle is weighted by its frequency. For texts with no repeated shingles, the measure reduces
to standard Jaccard similarity. See Ertl, "ProbMinHash: A Class of Locality-Sensitive Hash
Algorithms for the (Probability) Jaccard Similarity", 2020.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sojourn.llm.arrays import (
    GOLDEN_GAMMA,
    Words,
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_ranges,
    run_bounds,
    mix64,
    slice_by_bytes,
)

# The remaining 16 bits of a shingle's sort key hold the index of its text within the slice.
_HASH_BITS = 48


@dataclass(frozen=True)
class Shingles:
    """Flattened distinct shingles for a batch of texts; ``counts`` holds the number per text."""

    hashes: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Shingle each text. A text under ``width`` words, even if empty, yields one shingle."""
        parts = [
            _compute_shingles(Words.of(texts[part]), width)
            for part in slice_by_bytes(texts)
        ]
        return cls(*map(np.concatenate, zip(*parts)))


def _compute_shingles(
    words: Words, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    counts = np.maximum(words.counts - width + 1, 1)
    starts = lengths_to_offsets(counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[expand_ranges(starts[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    hashes = mix64(rolling_hashes[expand_ranges(starts[:-1], counts)]) >> (
        64 - _HASH_BITS
    )
    keys = np.sort(
        lengths_to_parent_indices(counts).view(np.uint64) << _HASH_BITS | hashes
    )
    bounds = run_bounds(keys)
    distinct_counts = np.diff(np.searchsorted(bounds, lengths_to_offsets(counts)))
    return keys[bounds[:-1]] & ((1 << _HASH_BITS) - 1), np.diff(bounds), distinct_counts


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute a ProbMinHash1a signature of ``num_registers`` shingle hashes for each text.

    Each shingle is a Poisson process whose rate is its weight. Each arrival is assigned to a random
    register, which stores the shingle with the earliest arrival. Two texts then match in a register
    with probability equal to their similarity. Sampling stops for a shingle once its arrival time
    exceeds the maximum in its text's registers, which for long texts usually takes one arrival.
    """
    min_times = np.full(len(shingles.counts) * num_registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint64)
    hashes = shingles.hashes
    mean_gaps = 1 / shingles.weights
    text_ids = lengths_to_parent_indices(shingles.counts)
    last_times, num_sampled = np.zeros(len(hashes)), 0
    while len(hashes):
        # Sample multiple arrivals per iteration for the few shingles that stay active longest.
        arrivals = np.arange(
            num_sampled, num_sampled + 1 + num_sampled // 4, dtype=np.uint64
        )
        bits = mix64(hashes + (arrivals[:, None] + 1) * GOLDEN_GAMMA)
        times = np.log(((bits >> 24).view(np.int64) + 0.5) / (1 << 40)) * -mean_gaps
        times[0] += last_times
        if len(arrivals) > 1:
            np.cumsum(times, axis=0, out=times)
        slots = text_ids * num_registers + (
            (bits & 0xFFFFFF).view(np.int64) * num_registers >> 24
        )
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times[slots] == times)
        signatures[slots.ravel()[min_indices]] = hashes[min_indices % len(hashes)]

        stop_times = min_times.reshape(-1, num_registers).max(axis=1)
        active = np.flatnonzero(times[-1] < stop_times[text_ids])
        hashes = hashes[active]
        mean_gaps = mean_gaps[active]
        text_ids = text_ids[active]
        last_times = times[-1, active]
        num_sampled = num_sampled + len(arrivals)
    return signatures.reshape(-1, num_registers)


class ExactSimilarityScorer:
    """Compute exact similarities within a batch of texts, addressed by row index."""

    def __init__(self, shingles: Shingles):
        unique_hashes, self.numbers = np.unique(shingles.hashes, return_inverse=True)
        self.weights = shingles.weights
        self.counts = shingles.counts
        self.offsets = lengths_to_offsets(shingles.counts)
        self.totals = np.add.reduceat(shingles.weights, self.offsets[:-1])
        self.scratch = np.zeros(len(unique_hashes), np.int64)

    def _aligned(
        self, row: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight of each candidate shingle in text ``row`` and in its own text."""
        row_slice = slice(self.offsets[row], self.offsets[row + 1])
        candidate_positions = expand_ranges(
            self.offsets[candidates], self.counts[candidates]
        )
        self.scratch[self.numbers[row_slice]] = self.weights[row_slice]
        row_weights = self.scratch[self.numbers[candidate_positions]]
        self.scratch[self.numbers[row_slice]] = 0
        return row_weights, self.weights[candidate_positions]

    def upper_bounds(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return a similarity upper bound per candidate, exact if shared shingle weights match."""
        x, y = self._aligned(row, candidates)
        starts = lengths_to_offsets(self.counts[candidates])[:-1]
        unshared_weight = np.repeat(
            np.add.reduceat(y * (x == 0), starts), self.counts[candidates]
        )
        return np.add.reduceat(
            x * y / (self.totals[row] * y + unshared_weight * x), starts
        )

    def similarity(self, row: int, candidate: int) -> float:
        """Return the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

        With shingles sorted by ``x / y``, the maximum is the ``y`` term up to ``i``, then ``x``.
        """
        x, y = self._aligned(row, np.array([candidate]))
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return (x * y / ((self.totals[row] - x.cumsum()) * y + y.cumsum() * x)).sum()
